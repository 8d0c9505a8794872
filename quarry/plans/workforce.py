"""Workforce reports over the HR master (``employee``), its first-supervisor
bridge (``supervisor_link``), position levels (``job_position``) and the
payroll system's ``worker`` table.

Codes are compared with :func:`quarry.functions.codes.code_key` (case and
trailing blanks ignored) and output exactly as stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.codes import (code_in, code_is, code_key, composite_code, right_chars,
                                    sentinel_fallback)
from quarry.functions.money import is_blank
from quarry.operators.graph import transitive_ancestors
from quarry.operators.relational import filter_codes, fold_distinct, membership, scalar_lookup, sort_report
from quarry.sources.tables import scan_table


# ---------------------------------------------------------------- org charts

@dataclass(frozen=True)
class OrgChartPreset:
    """Filter of one departmental org chart; ``dept`` places the department column."""
    employer: str | None = None
    level1: str | None = None
    level2: str | None = None
    level3: str | None = None
    exclude_drivers: bool = False
    dept: str | None = None  # None, "before_title" or "after_title"


# The five departmental charts: organisation codes each one selects.
ORG_CHART_PRESETS = {
    "legal": OrgChartPreset(level1="001", level2="ADM", level3="LEG"),
    "risk": OrgChartPreset(level1="001", level2="RSK"),
    "safety": OrgChartPreset(level2="SAS"),
    "operations": OrgChartPreset(level1="001", level2="XTT", exclude_drivers=True, dept="before_title"),
    "technology": OrgChartPreset(employer="044", level3="ADM", exclude_drivers=True, dept="after_title"),
}


def _preset_rows(employee: DataFrame, preset: OrgChartPreset) -> DataFrame:
    include = {c: getattr(preset, c) for c in ("employer", "level1", "level2", "level3") if getattr(preset, c)}
    # `<>` drops NULL security, as SQL does.
    exclude = {"security": "DRV"} if preset.exclude_drivers else {}
    return filter_codes(employee.where(F.col("term_code") == 0), include, exclude)


def _supervisor_names(employee: DataFrame) -> DataFrame:
    return employee.select(code_key("employer").alias("s_er"), code_key("emp_no").alias("s_en"),
                           F.col("check_name").alias("reports_to")).distinct()


def _link_keys(links: DataFrame) -> DataFrame:
    return links.select(code_key("employer").alias("l_er"), code_key("emp_no").alias("l_en"),
                        code_key("sup_employer").alias("l_ser"), code_key("sup_emp_no").alias("l_sen")).distinct()


def org_chart(employee: DataFrame, links: DataFrame, preset: OrgChartPreset) -> DataFrame:
    """Distinct active staff of one department with title and supervisor's name.

    Employee -> link -> supervisor are left joins; repeated employees and links
    collapse in the folding DISTINCT, so the link and supervisor sides are made
    distinct on their join keys first, which is exact and shrinks both shuffles.
    """
    staff = _preset_rows(employee, preset).select(
        code_key("employer").alias("e_er"), code_key("emp_no").alias("e_en"),
        right_chars("emp_no", 6).alias("employee_id"), F.col("check_name").alias("name"),
        "title", F.col("level3").alias("dept"))
    lk = _link_keys(links)
    sup = _supervisor_names(employee)
    joined = staff.join(lk, (staff.e_er == lk.l_er) & (staff.e_en == lk.l_en), "left") \
        .join(sup, (F.col("l_ser") == sup.s_er) & (F.col("l_sen") == sup.s_en), "left")
    if preset.dept == "before_title":
        cols = ["employee_id", "name", "dept", "title", "reports_to"]
    elif preset.dept == "after_title":
        cols = ["employee_id", "name", "title", "dept", "reports_to"]
    else:
        cols = ["employee_id", "name", "title", "reports_to"]
    return sort_report(fold_distinct(joined.select(*cols)), ["name"])


def org_chart_job(spark: SparkSession, tables: str, preset: str) -> DataFrame:
    """The chart of a named preset."""
    return org_chart(scan_table(spark, tables, "employee"), scan_table(spark, tables, "supervisor_link"),
                     ORG_CHART_PRESETS[preset])


def org_chart_legal(spark: SparkSession, tables: str) -> DataFrame:
    """Legal department chart."""
    return org_chart_job(spark, tables, "legal")


def org_chart_risk(spark: SparkSession, tables: str) -> DataFrame:
    """Risk department chart."""
    return org_chart_job(spark, tables, "risk")


def org_chart_safety(spark: SparkSession, tables: str) -> DataFrame:
    """Safety department chart."""
    return org_chart_job(spark, tables, "safety")


def org_chart_operations(spark: SparkSession, tables: str) -> DataFrame:
    """Operations chart (non-drivers) with the department before the title."""
    return org_chart_job(spark, tables, "operations")


def org_chart_technology(spark: SparkSession, tables: str) -> DataFrame:
    """Technology chart (non-drivers) with the department after the title."""
    return org_chart_job(spark, tables, "technology")


# ---------------------------------------------------------------- roster and lookup

# Employers whose staff make up the roster.
ROSTER_EMPLOYERS = ("051", "001", "065", "044")


def _roster_base(employee: DataFrame, positions: DataFrame, links: DataFrame, where) -> DataFrame:
    e = employee.where(where).alias("e")
    p = positions.select(code_key("employer").alias("p_er"), code_key("position").alias("p_pos"), "org_level")
    lk = links.select(code_key("employer").alias("l_er"), code_key("emp_no").alias("l_en"),
                      code_key("sup_employer").alias("l_ser"), code_key("sup_emp_no").alias("l_sen"),
                      F.col("sup_name").alias("l_sup_name"))
    s = employee.select(code_key("employer").alias("s_er"), code_key("emp_no").alias("s_en"),
                        F.col("check_name").alias("s_check_name"), F.col("emp_no").alias("s_emp_no"),
                        F.col("title").alias("s_title"), F.col("email").alias("s_email"))
    return e.join(p, (code_key(F.col("e.employer")) == p.p_er) & (code_key(F.col("e.position")) == p.p_pos), "left") \
        .join(lk, (code_key(F.col("e.employer")) == lk.l_er) & (code_key(F.col("e.emp_no")) == lk.l_en), "left") \
        .join(s, (F.col("l_ser") == s.s_er) & (F.col("l_sen") == s.s_en), "left")


def _roster_columns():
    return [
        F.col("e.employer").alias("employer"),
        right_chars(F.col("e.emp_no"), 6).alias("ee_id"),
        F.col("e.full_name").alias("complete_name"),
        F.col("e.level1").alias("company"),
        F.col("e.level2").alias("sbu"),
        F.col("e.level3").alias("dept"),
        composite_code("e.level1", "e.level2", "e.level3", "e.level4").alias("org_code"),
        F.col("e.position").alias("position"),
        F.col("e.title").alias("title"),
        F.col("e.security").alias("security"),
        F.col("org_level"),
        F.col("e.email").alias("email"),
        sentinel_fallback("e.adjusted_flag", "e.original_hire", "e.adjusted_hire").alias("recent_hire"),
    ]


def employee_roster(employee: DataFrame, positions: DataFrame, links: DataFrame,
                    employers=ROSTER_EMPLOYERS) -> DataFrame:
    """Nineteen-column roster of active non-driver staff with first-supervisor details.

    Every join match multiplies rows; nothing is deduplicated. Sorted by the
    supervisor's id.
    """
    where = code_in("employer", employers) & (F.col("term_code") == 0) & (code_key("security") != "DRV")
    base = _roster_base(employee, positions, links, where)
    out = base.select(*_roster_columns(),
                      F.col("e.term_date").alias("term_date"),
                      F.col("s_check_name").alias("supervisor"),
                      F.col("l_sup_name").alias("first_supervisor_name"),
                      right_chars(F.col("s_emp_no"), 6).alias("first_supervisor_id"),
                      F.col("s_title").alias("first_supervisor_title"),
                      F.col("s_email").alias("first_supervisor_email"))
    return out.orderBy(F.col("first_supervisor_id").asc_nulls_first())


def employee_roster_job(spark: SparkSession, tables: str) -> DataFrame:
    """The roster over the HR tables."""
    return employee_roster(scan_table(spark, tables, "employee"), scan_table(spark, tables, "job_position"),
                           scan_table(spark, tables, "supervisor_link"))


# First names the access lookup searches for.
LOOKUP_FIRST_NAMES = ("Torlum", "Zeisk")


def employee_lookup(employee: DataFrame, positions: DataFrame, links: DataFrame,
                    first_names=LOOKUP_FIRST_NAMES, last_name: str | None = None) -> DataFrame:
    """The first 13 roster columns for named people, leavers included.

    The supervisor joins add no column but still repeat a row once per matching
    link and supervisor row, as the original access query does.
    """
    where = code_in("first_name", first_names)
    if last_name is not None:
        where = where & code_is("last_name", last_name)
    return _roster_base(employee, positions, links, where).select(*_roster_columns())


def employee_lookup_job(spark: SparkSession, tables: str) -> DataFrame:
    """The name lookup over the HR tables."""
    return employee_lookup(scan_table(spark, tables, "employee"), scan_table(spark, tables, "job_position"),
                           scan_table(spark, tables, "supervisor_link"))


# ---------------------------------------------------------------- link checks and chains

def supervisor_link_check(links: DataFrame, employee: DataFrame) -> DataFrame:
    """Each distinct supervisor pair named by a link, found or not in the HR master.

    Keys match ignoring trailing blanks only (case counts).
    """
    pairs = links.select("sup_employer", "sup_emp_no").distinct() \
        .withColumn("k_er", F.rtrim("sup_employer")).withColumn("k_en", F.rtrim("sup_emp_no"))
    known = employee.select(F.rtrim("employer").alias("k_er"), F.rtrim("emp_no").alias("k_en"))
    return membership(pairs, known, ["k_er", "k_en"]).select("sup_employer", "sup_emp_no", "found")


def supervisor_link_check_job(spark: SparkSession, tables: str) -> DataFrame:
    """Supervisor pairs found or not in the HR master."""
    return supervisor_link_check(scan_table(spark, tables, "supervisor_link"), scan_table(spark, tables, "employee"))


def reporting_chain(employee: DataFrame, links: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Every direct and indirect supervisor of each employee with the smallest depth."""
    starts = employee.select(F.rtrim("employer").alias("employer"), F.rtrim("emp_no").alias("emp_no")).distinct()
    edges = links.select(F.rtrim("employer").alias("employer"), F.rtrim("emp_no").alias("emp_no"),
                         F.rtrim("sup_employer").alias("ancestor_employer"),
                         F.rtrim("sup_emp_no").alias("ancestor_emp_no")).distinct()
    return transitive_ancestors(starts, edges, ["employer", "emp_no"], ["ancestor_employer", "ancestor_emp_no"],
                                checkpoint=checkpoint)


def reporting_chain_job(spark: SparkSession, tables: str) -> DataFrame:
    """Reporting chains over the HR tables."""
    return reporting_chain(scan_table(spark, tables, "employee"), scan_table(spark, tables, "supervisor_link"))


def worker_supervisor(worker: DataFrame) -> DataFrame:
    """Each payroll worker with the employee number of its supervisor in the same company."""
    w = worker.select("company", "emp_no", "person_key", "sup_person_key")
    s = worker.select(code_key("company").alias("s_co"), F.col("person_key").alias("s_pk"),
                      F.col("emp_no").alias("supervisor_emp_no"))
    return w.join(s, (code_key(w.company) == s.s_co) & (w.sup_person_key == s.s_pk), "left") \
        .select("company", "emp_no", "person_key", "supervisor_emp_no")


def worker_supervisor_job(spark: SparkSession, tables: str) -> DataFrame:
    """Payroll workers with their supervisor's employee number."""
    return worker_supervisor(scan_table(spark, tables, "worker"))


# Attribute that holds a worker's directory username.
USERNAME_ATTRIBUTE = "SSO_EMAIL"


def with_username(df: DataFrame, attributes: DataFrame, company, person_key, name: str = "username") -> DataFrame:
    """Attach the directory username; a worker with several such attributes fails the job."""
    attrs = attributes.where(F.col("name") == USERNAME_ATTRIBUTE)
    return scalar_lookup(df, attrs, [F.rtrim(company), F.rtrim(person_key)],
                         [F.rtrim(attrs.company), F.rtrim(attrs.person_key)], attrs.value, name,
                         "more than one directory username for a worker")


def worker_username(worker: DataFrame, attributes: DataFrame) -> DataFrame:
    """Each worker's directory username; several for one worker fail the job."""
    w = worker.select("company", "person_key")
    return with_username(w, attributes, w.company, w.person_key).select("company", "person_key", "username")


def leaver_accounts(employee: DataFrame, worker: DataFrame, attributes: DataFrame) -> DataFrame:
    """Directory usernames that payroll still holds for people who left, whatever the worker's own status.

    The HR employer is the payroll company code with a leading zero. A worker with several usernames gives a row
    for each.
    """
    left = employee.where("term_code <> 0").select(code_key("employer").alias("er"), code_key("emp_no").alias("en"),
                                                   "term_date").distinct()
    names = attributes.where((F.col("name") == USERNAME_ATTRIBUTE) & ~is_blank("value")).select(
        code_key("company").alias("co"), code_key("person_key").alias("pk"), F.col("value").alias("username")).distinct()
    return worker.join(left, (code_key(F.concat(F.lit("0"), F.col("company"))) == F.col("er"))
                       & (code_key("emp_no") == F.col("en"))) \
        .join(names, (code_key("company") == F.col("co")) & (code_key("person_key") == F.col("pk"))) \
        .select("company", "emp_no", "person_key", "status", "term_date", "username").distinct()


def leaver_accounts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Accounts that people who left still have."""
    return leaver_accounts(*[scan_table(spark, tables, n) for n in ("employee", "worker", "worker_attribute")])


def worker_username_job(spark: SparkSession, tables: str) -> DataFrame:
    """Usernames of the payroll workers."""
    return worker_username(scan_table(spark, tables, "worker"), scan_table(spark, tables, "worker_attribute"))
