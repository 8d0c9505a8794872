"""Site permission reports over a snapshot of site collections.

``securables`` is the object tree (collection root webs, subsites, lists and
libraries, folders, files, list items) and ``role_assignments`` holds each
object's effective assignments. A report has one row per reported object and
assignment: group grants are expanded to their members, ``Limited Access`` is
removed, and each collection starts with a row naming its administrators.

Five switch combinations decide which objects are reported:

* ``site_permissions``: root web and its unique lists;
* ``recursive``: unique subsites at any depth (an inheriting subsite hides its
  subtree) and their unique lists;
* ``inherited``: root web and all its visible lists;
* ``items``: root web, its unique lists and unique items below its lists;
* ``full``: every web, list and item, unique or not.

Walks down the tree are rounds of joins on ``parent_id``; the web of a list is
its parent, so subsites need a walk but root lists do not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.web import filter_join
from quarry.operators.graph import descendants
from quarry.operators.relational import exclude_listed
from quarry.session import task_count
from quarry.sources.delimited import export_csv
from quarry.sources.tables import materialize, scan_table

# List titles that are system lists and never reported (compared ignoring case).
SYSTEM_LISTS = ("Theme Gallery", "Workflow Tasks", "Converted Forms", "Solution Store", "Master Pages")
LIST_KINDS = ("List", "DocumentLibrary")
ITEM_KINDS = ("Folder", "File", "ListItem")
DROPPED_LEVEL = "limited access"

REPORT_COLUMNS = ["object", "title", "url", "has_unique_permissions", "users", "type", "permissions",
                  "granted_through"]
# CSV header labels of the permission report, in column order.
REPORT_HEADER = ["Object", "Title", "URL", "HasUniquePermissions", "Users", "Type", "Permissions", "GrantedThrough"]
# Each collection starts with its administrators, then come its sites, lists and items.
REPORT_ORDER = ["root_id", "section", "object_id", "type", "granted_through", "users"]


def origin(site_url, site_path) -> Column:
    """The site URL with its server-relative path removed when it is a suffix."""
    su, sp = F.col(site_url), F.col(site_path)
    return F.when(su.endswith(sp), F.expr(f"substring({site_url}, 1, length({site_url}) - length({site_path}))")) \
        .otherwise(su)


def object_url() -> Column:
    """Address of a securable: the site URL for webs, origin + path or display form for others."""
    o = origin("site_url", "site_path")
    return F.when(F.col("kind") == "Web", F.col("site_url")) \
        .when(F.col("kind") == "ListItem",
              F.concat(o, F.col("display_form"), F.lit("?ID="), F.col("item_id").cast("string"))) \
        .otherwise(F.concat(o, F.col("path")))


def object_label() -> Column:
    """Report label of a securable's kind."""
    k = F.col("kind")
    return F.when(k == "Web", F.lit("Site")).when(k.isin(*LIST_KINDS), F.lit("List or Library")) \
        .when(k == "ListItem", F.lit("List Item")).otherwise(k)


def object_title() -> Column:
    """Report title: file name for folders and files, else the title."""
    return F.when(F.col("kind").isin("Folder", "File"), F.col("file_name")).otherwise(F.col("title"))


def _objects(securables: DataFrame) -> DataFrame:
    return securables.select("id", "parent_id", "kind", "title", "path", "file_name", "item_id", "display_form",
                             "site_url", "site_path", "hidden", "has_unique")


def admin_rows(securables: DataFrame) -> DataFrame:
    """One row per site collection naming its administrators."""
    roots = securables.where(F.col("parent_id").isNull())
    return roots.select(
        F.col("id").alias("root_id"), F.lit(0).alias("section"), F.col("id").alias("object_id"),
        F.lit("Site Collection").alias("object"), F.col("title"), F.col("site_url").alias("url"),
        F.lit(True).alias("has_unique_permissions"),
        F.coalesce(F.array_join("site_admins", ","), F.lit("")).alias("users"),
        F.lit("Site Collection Administrators").alias("type"), F.lit("Site Owner").alias("permissions"),
        F.lit("Direct Permissions").alias("granted_through"))


def grant_rows(objects: DataFrame, assignments: DataFrame) -> DataFrame:
    """One row per reported object and assignment, with groups expanded."""
    a = assignments.select(F.col("object_id").alias("id"), F.col("principal_type"), "login",
                           F.col("title").alias("principal_title"), "levels", "members")
    kept = F.filter("levels", lambda x: F.lower(x) != DROPPED_LEVEL)
    is_group = F.col("principal_type") == "SharePointGroup"
    rows = objects.join(a, "id", "inner").select(
        "root_id", "section", F.col("id").alias("object_id"),
        object_label().alias("object"), object_title().alias("title"), object_url().alias("url"),
        F.col("has_unique").alias("has_unique_permissions"),
        F.when(is_group, F.array_join("members", ",")).otherwise(F.col("principal_title")).alias("users"),
        F.col("principal_type").alias("type"),
        filter_join("levels", DROPPED_LEVEL).alias("permissions"),
        F.when(is_group, F.concat(F.lit("SharePoint Group: "), F.col("login")))
        .otherwise(F.lit("Direct Permissions")).alias("granted_through"),
        F.size(kept).alias("__n_levels"),
        F.when(is_group, F.size("members")).otherwise(F.lit(1)).alias("__n_users"))
    return rows.where((F.col("__n_levels") > 0) & (F.col("__n_users") > 0)).drop("__n_levels", "__n_users")


def _roots(objs: DataFrame) -> DataFrame:
    return objs.where(F.col("parent_id").isNull() & (F.col("kind") == "Web")) \
        .withColumn("root_id", F.col("id")).withColumn("section", F.lit(1))


def _lists_of(objs: DataFrame, webs: DataFrame, unique_only: bool) -> DataFrame:
    lists = exclude_listed(objs.where(F.col("kind").isin(*LIST_KINDS)), "title", SYSTEM_LISTS, hidden="hidden")
    if unique_only:
        lists = lists.where(F.col("has_unique"))
    return lists.join(webs.select(F.col("id").alias("parent_id"), "root_id"), "parent_id", "inner") \
        .withColumn("section", F.lit(2))


def _below(objs: DataFrame, tree: DataFrame, starts: DataFrame, descend_if: Column, section: int,
           unique_only: bool = False) -> DataFrame:
    """Objects below ``starts``. The walk moves ids only; all other columns are joined once at its end."""
    found = descendants(tree, starts.select("id", "root_id"), descend_if)
    if unique_only:
        found = found.where(F.col("has_unique"))
    return objs.join(found.select("id", "root_id"), "id").withColumn("section", F.lit(section))


def report_rows(securables: DataFrame, assignments: DataFrame, recursive: bool = False, items: bool = False,
                inherited: bool = False) -> DataFrame:
    """Administrators and grants of the reported objects in no order, with the columns of ``REPORT_ORDER``."""
    objs = _objects(securables)
    tree = objs.select("id", "parent_id", "kind", "has_unique")
    if recursive or items:
        tree = materialize(tree, "tree")
    roots = _roots(objs)
    webs = roots
    if recursive:
        webs = roots.unionByName(_below(objs, tree, roots, (F.col("kind") == "Web")
                                        & (F.lit(inherited) | F.col("has_unique")), section=1))
    lists_all = _lists_of(objs, webs, unique_only=False)
    lists = lists_all if inherited else lists_all.where(F.col("has_unique"))
    reported = webs.unionByName(lists)
    if items:
        # Items at any folder depth get the same test, even if their list inherits.
        reported = reported.unionByName(_below(objs, tree, lists_all, F.col("kind").isin(*ITEM_KINDS), section=3,
                                               unique_only=not inherited))
    return admin_rows(securables).unionByName(grant_rows(reported, assignments))


def site_permissions_report(securables: DataFrame, assignments: DataFrame, recursive: bool = False,
                            items: bool = False, inherited: bool = False) -> DataFrame:
    """The permission report for one combination of the three switches."""
    return report_rows(securables, assignments, recursive, items, inherited).orderBy(*REPORT_ORDER) \
        .select(*REPORT_COLUMNS)


def site_permissions(securables: DataFrame, assignments: DataFrame) -> DataFrame:
    """Report of root sites and their unique lists."""
    return site_permissions_report(securables, assignments)


def site_permissions_full(securables: DataFrame, assignments: DataFrame) -> DataFrame:
    """Report of every site, list and item."""
    return site_permissions_report(securables, assignments, recursive=True, items=True, inherited=True)


def _load(spark, tables):
    return scan_table(spark, tables, "securables"), scan_table(spark, tables, "role_assignments")


def _job(spark, tables, output, **switches):
    return export_csv(report_rows(*_load(spark, tables), **switches), output, REPORT_HEADER, REPORT_ORDER,
                      REPORT_COLUMNS)


def site_permissions_job(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Root sites and their unique lists, written as CSV (to ``output``, or a new folder), as all reports here."""
    return _job(spark, tables, output)


def site_permissions_recursive_job(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Unique sites at every depth and their unique lists."""
    return _job(spark, tables, output, recursive=True)


def site_permissions_inherited_job(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Root sites and all their visible lists."""
    return _job(spark, tables, output, inherited=True)


def site_permissions_items_job(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Root sites, unique lists and unique items below the root's lists."""
    return _job(spark, tables, output, items=True)


def site_permissions_full_job(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Every site, list and item, inherited or not."""
    return _job(spark, tables, output, recursive=True, items=True, inherited=True)


def user_access_index(report: DataFrame) -> DataFrame:
    """One row per user named in a report row, with the object and grant."""
    exploded = report.select(F.explode(F.split("users", ",")).alias("user"), "object", "url", "permissions",
                             "granted_through")
    return exploded.where(F.col("user") != "").distinct()


def user_access_index_job(spark: SparkSession, tables: str) -> DataFrame:
    """Who can reach what, from the full report."""
    return user_access_index(report_rows(*_load(spark, tables), recursive=True, items=True, inherited=True))


def level_holders(assignments: DataFrame) -> DataFrame:
    """Who holds which level on which object: members of groups, or the named principal itself."""
    names = F.when(F.col("principal_type") == "SharePointGroup", F.col("members")).otherwise(F.array("title"))
    spread = assignments.repartition(task_count(assignments.sparkSession), "object_id")
    return spread.select("object_id", "levels", F.explode(names).alias("user")) \
        .select("object_id", "user", F.explode("levels").alias("level")) \
        .where((F.col("user") != "") & (F.col("level") != "") & (F.lower("level") != DROPPED_LEVEL)).distinct()


def access_beyond_parent(securables: DataFrame, assignments: DataFrame) -> DataFrame:
    """Where permissions widen: levels that someone holds on a uniquely permissioned object but not on its parent."""
    objects = securables.where(F.col("has_unique") & F.col("parent_id").isNotNull()) \
        .select(F.col("id").alias("object_id"), "parent_id", "kind", "path")
    held = level_holders(assignments)
    above = held.withColumnRenamed("object_id", "parent_id")
    return objects.join(held, "object_id").join(above, ["parent_id", "user", "level"], "left_anti") \
        .groupBy("object_id", "kind", "path", "user").agg(F.array_sort(F.collect_set("level")).alias("levels"))


def access_beyond_parent_job(spark: SparkSession, tables: str) -> DataFrame:
    """Rights that objects give beyond those of their parents."""
    return access_beyond_parent(*_load(spark, tables))
