"""File listings checked against a walk over the paths."""

from quarry.plans.shares import REPORT_ROOT, file_listing
from quarry.sources.tables import scan_table


def test_file_listing_matches_path_walk(spark, sf001):
    listing = scan_table(spark, sf001, "folder_acl")
    got = sorted((r.path, r.folder, r.depth) for r in file_listing(listing, REPORT_ROOT).collect())
    prefix = REPORT_ROOT + "\\"
    expect = []
    for r in listing.select("path", "is_dir").collect():
        if r.is_dir or not r.path.lower().startswith(prefix.lower()):
            continue
        parts = r.path[len(prefix):].split("\\")
        expect.append((r.path, REPORT_ROOT, 0))
        for i in range(1, len(parts)):
            expect.append((r.path, prefix + "\\".join(parts[:i]), i))
    assert got == sorted(expect) and got


def test_flat_listing_has_only_top_files(spark, sf001):
    listing = scan_table(spark, sf001, "folder_acl")
    flat = file_listing(listing, REPORT_ROOT, recursive=False).collect()
    assert all("\\" not in r.path[len(REPORT_ROOT) + 1:] for r in flat)
