"""Open work locations: sites with a blank stop date, with the packed fixed-width
field unpacked and the location description looked up in the code table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.codes import code_in, code_is, code_key, unpack_fixed_width
from quarry.operators.relational import scalar_lookup
from quarry.sources.tables import scan_table

LOCATION_EMPLOYERS = ("001", "051", "044", "065")
# 1-based (start, length) of each field inside the packed location text.
PACKED_LAYOUT = [("start_date", 1, 10), ("stop_date", 11, 10), ("training_allowed", 21, 1),
                 ("location_type", 22, 3), ("orientation", 25, 1), ("pst_required", 26, 3),
                 ("simulated_phone", 29, 4)]
LOCATION_CODE_TYPE = "LOC"


def open_locations(locations: DataFrame, codes: DataFrame, employers=LOCATION_EMPLOYERS) -> DataFrame:
    """22 columns per open site, ordered by location code. A NULL packed field drops the row.

    Sites and descriptions match on employer and code, ignoring case and trailing blanks.
    """
    loc = locations.where(code_in("employer", employers)
                          & (code_key(F.substring("packed", 11, 10)) == ""))
    c = codes.where(code_is("type", LOCATION_CODE_TYPE))
    loc = scalar_lookup(loc, c, [code_key("employer"), code_key("location_code")], [code_key("employer"), code_key("code")],
                        c.description, "location_description", "several descriptions for one location code")
    return loc.select(
        "employer", "location_code", "location_description", "address", "address2", "city", "state", "zip_code",
        "county", "activity", *unpack_fixed_width("packed", PACKED_LAYOUT), "phone", "unit", "naics", "sic", "unit_code") \
        .orderBy(F.col("location_code").asc_nulls_first(), "employer")


def open_locations_job(spark: SparkSession, tables: str) -> DataFrame:
    """Open sites of four employers."""
    return open_locations(scan_table(spark, tables, "work_location"), scan_table(spark, tables, "code_table"))
