"""File-share reports over a listing of paths with their access control lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.delimited import export_csv
from quarry.sources.tables import scan_table

# The share whose folders the access report covers.
REPORT_ROOT = "\\\\fs-rpt01.corp.example\\Reports"
ACL_HEADER = ["Folder Path", "IdentityReference", "AccessControlType", "IsInherited", "InheritanceFlags",
              "PropagationFlags"]


def under_root(path_col: str, root: str):
    """Paths strictly below ``root`` (case ignored); siblings sharing the prefix do not match."""
    prefix = root.rstrip("\\") + "\\"
    return F.lower(F.col(path_col)).startswith(prefix.lower())


def folder_acl_report(listing: DataFrame, root: str = REPORT_ROOT) -> DataFrame:
    """One row per folder below ``root`` and each entry of its ACL, in list order."""
    folders = listing.where(F.col("is_dir") & under_root("path", root))
    entries = folders.select("path", F.posexplode("acl").alias("pos", "e"))
    return entries.select(
        F.col("path").alias("folder_path"), F.col("e.identity").alias("identity"),
        F.col("e.access_type").alias("access_type"), F.col("e.inherited").alias("inherited"),
        F.col("e.inheritance_flags").alias("inheritance_flags"),
        F.col("e.propagation_flags").alias("propagation_flags"))


def folder_acl_report_job(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The folder access report; it replaces the CSV at ``output`` (by default a new folder)."""
    return export_csv(folder_acl_report(scan_table(spark, tables, "folder_acl")), output, ACL_HEADER)


def file_listing(listing: DataFrame, root: str, recursive: bool = True) -> DataFrame:
    """Files below ``root`` from a share listing, skipping directories.

    The flat form lists only the files directly in ``root``. The recursive form
    lists files at any depth and also yields each parent folder on the way, one
    row per (file, folder) with the folder's depth below the root.
    """
    prefix = root.rstrip("\\") + "\\"
    files = listing.where(~F.col("is_dir") & F.lower(F.col("path")).startswith(prefix.lower())) \
        .select("path", F.substring(F.col("path"), len(prefix) + 1, 1 << 30).alias("rel"))
    parts = F.split(F.col("rel"), r"\\")
    if not recursive:
        return files.where(F.size(parts) == 1).select("path", F.lit(root).alias("folder"), F.lit(0).alias("depth"))
    with_parts = files.select("path", parts.alias("parts"))
    # Parent folders: every proper prefix of the relative path, plus the root itself.
    folders = with_parts.select("path", F.posexplode(F.slice("parts", 1, F.greatest(F.size("parts") - 1, F.lit(0))))
                                .alias("i", "seg"), "parts")
    nested = folders.select("path", (F.col("i") + 1).alias("depth"),
                            F.concat(F.lit(prefix), F.array_join(F.slice("parts", 1, F.col("i") + 1), "\\"))
                            .alias("folder"))
    top = with_parts.select("path", F.lit(root).alias("folder"), F.lit(0).alias("depth"))
    return top.unionByName(nested).select("path", "folder", "depth")


def file_listing_job(spark: SparkSession, tables: str) -> DataFrame:
    """Files under the report share, with their parent folders."""
    return file_listing(scan_table(spark, tables, "folder_acl"), REPORT_ROOT, recursive=True)
