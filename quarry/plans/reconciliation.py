"""Differences between the HR master and the payroll system.

A person is an employer and an employee number; the payroll system's company code is the employer's without its
leading zero. Codes and names are compared, and returned, in upper case and without trailing blanks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.codes import code_key
from quarry.sources.tables import scan_table

FIELDS = ("first_name", "last_name", "supervisor")


def _employer(company: str) -> Column:
    return code_key(F.concat(F.lit("0"), F.col(company)))


def _person(employer: Column, number: str) -> Column:
    return F.concat(employer, F.lit("/"), code_key(number))


def _facts(rows: DataFrame, system: str, employer: Column, active: Column | None = None, record: bool = True,
           **values: Column) -> DataFrame:
    """What one table says of each person: the values of some fields, and whether it is the person's own record."""
    fields = [values.get(f, F.lit(None).cast("string")).alias(f) for f in FIELDS]
    return rows.select(employer.alias("employer"), code_key("emp_no").alias("emp_no"), F.lit(system).alias("system"),
                       F.lit(record).alias("record"), (F.lit(False) if active is None else active).alias("active"), *fields)


def hr_payroll_differences(employee: DataFrame, worker: DataFrame, links: DataFrame) -> DataFrame:
    """One row per person and field for which the systems hold different values, with the values that each holds.

    People whom only one system knows give one row, for field ``record``, in which the other system's list is null.
    People who have left, by all of their HR records, are not compared. All tables are brought together by person in
    one grouping; only payroll supervisors need a join, as they are stored by person key.
    """
    chiefs = worker.select(code_key("company").alias("c"), code_key("person_key").alias("k"),
                           _person(_employer("company"), "emp_no").alias("chief")).distinct()
    below = worker.select("company", "emp_no", code_key("company").alias("c"), code_key("sup_person_key").alias("k")).distinct()
    facts = [
        _facts(employee, "hr", code_key("employer"), F.col("term_code") == 0,
               first_name=code_key("first_name"), last_name=code_key("last_name")),
        _facts(links, "hr", code_key("employer"), record=False, supervisor=_person(code_key("sup_employer"), "sup_emp_no")),
        _facts(worker, "payroll", _employer("company"), first_name=code_key("first_name"), last_name=code_key("last_name")),
        _facts(below.join(chiefs, ["c", "k"]), "payroll", _employer("company"), record=False, supervisor=F.col("chief")),
    ]
    everything = facts[0].unionByName(facts[1]).unionByName(facts[2]).unionByName(facts[3])

    def held(system: str, field: str) -> Column:
        return F.array_sort(F.collect_set(F.when((F.col("system") == system) & (F.col(field) != ""), F.col(field))))

    def known(system: str) -> Column:
        return F.bool_or(F.col("record") & (F.col("system") == system))

    people = everything.groupBy("employer", "emp_no").agg(
        known("hr").alias("in_hr"), known("payroll").alias("in_payroll"), F.bool_or("active").alias("active"),
        *[held(s, f).alias(f"{s}_{f}") for s in ("hr", "payroll") for f in FIELDS])
    none, empty = F.lit(None).cast("array<string>"), F.array().cast("array<string>")
    both = F.col("in_hr") & F.col("in_payroll")
    record = F.struct(F.lit("record").alias("field"), F.when(F.col("in_hr"), empty).otherwise(none).alias("hr"),
                      F.when(F.col("in_payroll"), empty).otherwise(none).alias("payroll"))
    compared = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"hr_{f}").alias("hr"), F.col(f"payroll_{f}").alias("payroll"))
                         for f in FIELDS])
    rows = F.when(both, F.filter(compared, lambda r: r["hr"] != r["payroll"])).otherwise(F.array(record))
    return people.where((F.col("in_hr") & F.col("active")) | (~F.col("in_hr") & F.col("in_payroll"))) \
        .select("employer", "emp_no", F.explode(rows).alias("r")).select("employer", "emp_no", "r.field", "r.hr", "r.payroll")


def hr_payroll_differences_job(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile the HR master with the payroll system."""
    return hr_payroll_differences(*[scan_table(spark, tables, t) for t in ("employee", "worker", "supervisor_link")])
