import pytest

from lattice.plans import landed, reference_sql
from tests.compare import assert_same_rows

QUERIES = [
    "edge_text_ingest",
    "edge_line_rejects",
    "bicliques_apriori",
    "bicliques_son",
    "expand_combinations",
    "city_text_ingest",
    "city_line_rejects",
    "city_latest_upsert",
    "country_text_ingest",
    "country_latest_upsert",
    "large_city_count_current",
    "late_landing_files",
]


@pytest.mark.parametrize("name", ["city_latest_upsert", "country_latest_upsert"])
def test_merging_again_into_the_stored_table_changes_nothing(spark, sf001, scratch_dir, name):
    for _ in range(2):
        df = getattr(landed, name)(spark, sf001, f"{scratch_dir}/table")
        assert_same_rows(df, sf001, reference_sql(name))
