"""Tasks that sort sales lines read small splits. The lines are made up."""

import pytest
from pyspark.sql import functions as F

from comptoir.plans.silver import silver_sales_clean
from comptoir.plans.summary import sales_report_cube
from comptoir.session import SORTED_SPLIT_BYTES, small_splits
from comptoir.sources.catalog import fresh_layers
from comptoir.sources.landing import SALES_COLUMNS

SETTING = "spark.sql.files.maxPartitionBytes"


@pytest.mark.parametrize(("before", "inside"), [("128m", SORTED_SPLIT_BYTES), ("1GB", SORTED_SPLIT_BYTES), ("134217728b", SORTED_SPLIT_BYTES), ("4mb", "4mb"), ("4096", "4096")])
def test_the_session_gets_its_setting_back(spark, before, inside):
    own = spark.conf.get(SETTING)
    try:
        spark.conf.set(SETTING, before)
        with pytest.raises(ValueError), small_splits(spark):
            assert spark.conf.get(SETTING) == str(inside)
            raise ValueError
        assert spark.conf.get(SETTING) == before
    finally:
        spark.conf.set(SETTING, own)


@pytest.mark.parametrize("job", [silver_sales_clean, sales_report_cube])
def test_lines_are_sorted_in_small_splits(spark, job, tmp_path, monkeypatch):
    # lines of an invented shop, in four files that fit one usual split, but not a small one
    texts = {c: F.lit("x") for c in SALES_COLUMNS} | {"date_commande": F.lit("2024-01-02"), "quantite": F.lit("1"), "prix_unitaire_eur": F.lit("2"), "montant_total_eur": F.lit("2")}
    lines = spark.range(0, 4000, 1, 4).withColumns(texts | {"id_commande": F.col("id").cast("string"), "source_file": F.lit("a.csv")}).drop("id")
    lines.write.parquet(f"{tmp_path}/sales_feed.parquet")
    listing = spark.sql("SELECT 'landing/a.csv' AS path, TIMESTAMP '2024-01-03' AS modified_at, 1L AS size_bytes")
    listing.write.parquet(f"{tmp_path}/landing_files.parquet")
    monkeypatch.setattr("comptoir.session.SORTED_SPLIT_BYTES", 4096)
    own, cost = spark.conf.get(SETTING), spark.conf.get("spark.sql.files.openCostInBytes")
    tasks, tracker = [], spark.sparkContext.statusTracker()
    group = f"splits-{job.__name__}"
    try:
        spark.conf.set("spark.sql.files.openCostInBytes", "1024")
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        spark.sparkContext.setJobGroup(group, "lines in small splits")
        assert job(spark, str(tmp_path), layers=fresh_layers("splits")).count() > 0
        for number in tracker.getJobIdsForGroup(group):
            tasks += [tracker.getStageInfo(s).numTasks for s in tracker.getJobInfo(number).stageIds if tracker.getStageInfo(s)]
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", cost)
        spark.conf.unset("spark.sql.files.minPartitionNum")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert max(tasks) >= 4 and spark.conf.get(SETTING) == own
