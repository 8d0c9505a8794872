"""Account provisioning export over the payroll system.

A worker is exported when it is on the allow list, or when it passes every
common test and either the driver test or the office test. The tests are
evaluated per combination of the worker with its HR record(s), their position
level(s) and its current payroll assignment(s), as the export's left joins do;
executives and trainees therefore enter only through the allow list.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.codes import (code_in, code_is, code_key, code_prefix, format_numeric_date,
                                    left_chars, trimmed_in)
from quarry.operators.relational import (classify, filter_with_override, fold_distinct, join_computed_key,
                                         join_current, left_lookup)
from quarry.plans.workforce import with_username
from quarry.sources.delimited import export_csv
from quarry.sources.tables import scan_table

CURRENT = 99999999  # expiry of a current row


@dataclass(frozen=True)
class ProvisioningConfig:
    allow: tuple[str, ...]
    admins: tuple[str, ...]
    upper: bool = False
    # payroll groups that make a driver eligible
    driver_groups: tuple[str, ...] = ("210", "210P", "330", "330P", "415", "520")
    office_unit: str = "DED"
    office_locations: tuple[str, ...] = ("FFL", "TNL", "ATL")
    office_levels: tuple[str, ...] = ("35", "31")


# Allow-list and admin-list ids of the three export versions.
BASE_CONFIG = ProvisioningConfig(allow=("100000", "100010", "100002"), admins=("100001", "100012"))
EXTENDED_CONFIG = ProvisioningConfig(allow=("100000", "100010", "100002", "100020", "100031"),
                                     admins=("100001", "100012", "100013", "100040"))
UPPER_CONFIG = ProvisioningConfig(allow=EXTENDED_CONFIG.allow, admins=EXTENDED_CONFIG.admins, upper=True)

FEED_COLUMNS = ["employee_id", "first_name", "last_name", "email", "hire_date", "birth_date", "role",
                "country_code", "supervisor_id", "language", "cost_center", "payroll_group",
                "payroll_group_description", "control_group", "security_group", "job_title", "username",
                "password"]


def _combinations(worker: DataFrame, employee: DataFrame, positions: DataFrame,
                  assignments: DataFrame) -> DataFrame:
    """Worker x HR record x position level x current assignment (all left joins)."""
    w = worker
    h = employee.select(code_key("employer").alias("h_er"), code_key("emp_no").alias("h_en"),
                        F.col("employer").alias("h_employer"), F.col("position").alias("h_position"),
                        F.col("level2").alias("h_level2"), F.col("level4").alias("h_level4"),
                        F.col("title").alias("h_title"))
    p = positions.select(code_key("employer").alias("p_er"), code_key("position").alias("p_pos"),
                         F.col("org_level").alias("p_org_level"))
    a = assignments.select(code_key("person_key").alias("a_pk"), F.col("group_code").alias("a_group"),
                           F.col("division").alias("a_division"), "expiry")
    # The HR employer is the payroll company code with a leading zero.
    with_hr = join_computed_key(w, h, [(code_key(F.concat(F.lit("0"), F.col("w.company"))), h.h_er),
                                       (code_key(F.col("w.emp_no")), h.h_en)])
    with_level = left_lookup(with_hr, p, [(code_key(F.col("h_employer")), p.p_er),
                                          (code_key(F.col("h_position")), p.p_pos)])
    return join_current(with_level, a, [(code_key(F.col("w.person_key")), a.a_pk)], current=CURRENT).drop("expiry")


def _worker_rule():
    """What a worker's own columns must say for any of its combinations to pass."""
    common = (code_key("w.status") != "ZZ") & code_is("w.company", "01") & (code_key("w.job_subcode") != "DTE") \
        & (code_key("w.dept") != "SHP") & (code_key("w.pay_company") != "XX")
    driver = code_is("w.job_class", "DRV") & code_prefix("w.control_group", "D")
    return common & (driver | code_is("w.job_class", "OFF"))


def _rule(cfg: ProvisioningConfig):
    driver = code_is("w.job_class", "DRV") & code_in("a_group", cfg.driver_groups)
    office = code_is("w.job_class", "OFF") & code_is("h_level2", cfg.office_unit) \
        & code_in("h_level4", cfg.office_locations) & code_in("p_org_level", cfg.office_levels)
    return _worker_rule() & (driver | office)


def eligible_combinations(worker, employee, positions, assignments, cfg: ProvisioningConfig) -> DataFrame:
    """Combinations that pass the rule, plus every combination of an allow-listed worker.

    Workers whose own columns rule them out are dropped before the joins.
    """
    able = filter_with_override(worker.alias("w"), _worker_rule(), "w.emp_no", cfg.allow)
    return filter_with_override(_combinations(able, employee, positions, assignments), _rule(cfg), "w.emp_no",
                                cfg.allow)


def provisioning_eligible(worker, employee, positions, assignments, cfg: ProvisioningConfig = BASE_CONFIG) -> DataFrame:
    """The distinct workers the export keeps."""
    return eligible_combinations(worker, employee, positions, assignments, cfg) \
        .select(F.col("w.company").alias("company"), F.col("w.emp_no").alias("emp_no"),
                F.col("w.person_key").alias("person_key")).distinct()


def provisioning_feed(worker, employee, positions, assignments, groups, attributes,
                      cfg: ProvisioningConfig = BASE_CONFIG) -> DataFrame:
    """Eighteen-column account export of eligible workers (folding whole-row DISTINCT)."""
    kept = eligible_combinations(worker, employee, positions, assignments, cfg)
    g = groups.select(code_key("group_code").alias("g_group"), code_key("division").alias("g_division"),
                      F.col("description").alias("g_description"), "expiry", "type")
    s = worker.select(code_key("company").alias("s_co"), code_key("person_key").alias("s_pk"),
                      F.col("emp_no").alias("s_emp_no"))
    joined = join_current(kept, g, [(code_key("a_group"), g.g_group), (code_key("a_division"), g.g_division)],
                          current=CURRENT, where=code_is("type", "PR")).drop("expiry", "type")
    joined = left_lookup(joined, s, [(code_key(F.col("w.company")), s.s_co),
                                     (code_key(F.col("w.sup_person_key")), s.s_pk)])
    joined = with_username(joined, attributes, F.col("w.company"), F.col("w.person_key"))

    def lit(text: str):
        return F.lit(text.upper() if cfg.upper else text)

    is_drv, is_off, is_exe = code_is("w.job_class", "DRV"), code_is("w.job_class", "OFF"), code_is("w.job_class", "EXE")
    role = classify([(trimmed_in("w.emp_no", cfg.admins), lit("Admin")), (is_drv, lit("Employee")),
                     (is_off, lit("Group Manager")), (is_exe, lit("Executive Manager"))], "")
    cost_center = F.when(is_drv, left_chars("w.control_group", 1)).when(is_off, left_chars("h_level2", 1)) \
        .otherwise(F.lit(""))
    job_title = F.when(code_in("w.job_class", ["OFF", "EXE"]), F.col("h_title")) \
        .when(is_drv & code_is("w.job_subcode", "DTE"), F.lit("DRIVER TRAINEE")) \
        .when(is_drv & code_is("w.job_subcode", "DTR"), F.lit("DRIVER TRAINER")) \
        .otherwise(F.lit("DRIVER"))
    out = joined.select(
        F.col("w.emp_no").alias("employee_id"), F.col("w.first_name").alias("first_name"),
        F.col("w.last_name").alias("last_name"), F.col("w.email").alias("email"),
        format_numeric_date("w.hire").alias("hire_date"),
        format_numeric_date("w.birth", year=False).alias("birth_date"),
        role.alias("role"), F.lit("US").alias("country_code"), F.col("s_emp_no").alias("supervisor_id"),
        lit("en").alias("language"), cost_center.alias("cost_center"),
        F.when(is_drv, F.col("a_group")).otherwise(F.lit("OFFICE")).alias("payroll_group"),
        F.when(is_drv, F.col("g_description")).otherwise(F.lit("OFFICE")).alias("payroll_group_description"),
        F.col("w.control_group").alias("control_group"), F.col("w.job_class").alias("security_group"),
        job_title.alias("job_title"), F.col("username"), F.lit("").alias("password"))
    return fold_distinct(out).toDF(*export_header(cfg))


def _tables(spark, tables):
    return [scan_table(spark, tables, n) for n in ("worker", "employee", "job_position", "payroll_assignment")]


def provisioning_eligible_job(spark: SparkSession, tables: str) -> DataFrame:
    """Workers the base export keeps."""
    return provisioning_eligible(*_tables(spark, tables))


def _feed(spark, tables, cfg, output):
    return export_csv(provisioning_feed(*_tables(spark, tables), scan_table(spark, tables, "payroll_group"),
                                        scan_table(spark, tables, "worker_attribute"), cfg), output)


def provisioning_feed_job(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The export with the base allow and admin lists, written as CSV (to ``output``, or a new folder)."""
    return _feed(spark, tables, BASE_CONFIG, output)


def provisioning_feed_extended_job(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The export with two more ids on both lists."""
    return _feed(spark, tables, EXTENDED_CONFIG, output)


def provisioning_feed_upper_job(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The extended export with upper-case literals and column labels."""
    return _feed(spark, tables, UPPER_CONFIG, output)


def export_header(cfg: ProvisioningConfig) -> list[str]:
    """Column labels of the export; the upper-case version upper-cases them."""
    return [c.upper() for c in FEED_COLUMNS] if cfg.upper else list(FEED_COLUMNS)
