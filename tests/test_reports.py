"""Report jobs write their tables and exports."""

import csv
import os

from wagelens.plans.reports import (
    national_comparison,
    normalized_official_files,
    regional_comparison,
    regional_wage_ranking,
)
from wagelens.plans.store import TableStore
from wagelens.sources.tables import Tables


def test_reports_write_tables_and_exports(spark, sf001, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    t = Tables(spark, sf001)
    national = national_comparison(spark, t, store).collect()
    gaps = [r["pay_gap"] for r in national if r["pay_gap"] is not None]
    assert gaps == sorted(gaps, reverse=True)
    assert store.read("wages_comparison").count() == len(national)
    assert store.read("wages_by_source").count() > 0
    with open(os.path.join(store.root, "exports", "wages_comparison.csv"), encoding="utf-8") as fh:
        assert sum(1 for _ in csv.reader(fh)) == len(national) + 1

    regional = regional_comparison(spark, t, store).count()
    assert store.read("wages_comparison_regional").count() == regional
    assert os.path.isfile(os.path.join(store.root, "exports", "wages_comparison_regional.csv"))

    ranking = regional_wage_ranking(spark, t, store).count()
    with open(os.path.join(store.root, "exports", "regional_wage_rank.csv"), encoding="utf-8") as fh:
        assert sum(1 for _ in csv.reader(fh)) == ranking + 1

    rows = normalized_official_files(spark, t, store)
    assert rows.count() > 0
    rejected = store.read("normalize_rejections").collect()
    cleaned_files = {r["file"] for r in rows.select("file").distinct().collect()}
    assert all(r["file"] not in cleaned_files and r["reason"] for r in rejected)
