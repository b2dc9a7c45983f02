"""Landed CSV files are read by the names in their headers. The files are made up."""

import pytest

from comptoir.plans.bronze import load_changing_layouts
from comptoir.sources.catalog import create_layers, fresh_layers
from comptoir.sources.landing import SALES_COLUMNS, scan_landed_csv, scan_landed_layouts

USUAL = ",".join(SALES_COLUMNS)
TURNED = ",".join(SALES_COLUMNS[::-1])


@pytest.fixture()
def folder(tmp_path):
    (tmp_path / "a é.csv").write_text(f'{USUAL}\nCMD-1,2024-01-02,"Ada, ""A""",vis,FR,1,"12,50",9\n', encoding="utf-8")
    (tmp_path / "b.csv").write_text(f'﻿{TURNED}\r\n9,5,2,BE,"",Bob,2024-01-03,CMD-2\r\n', encoding="utf-8")
    (tmp_path / "c.csv").write_text(f"{USUAL}\n", encoding="utf-8")
    (tmp_path / "d.csv").write_text("", encoding="utf-8")
    (tmp_path / "e.part").write_text("unfinished", encoding="utf-8")
    return tmp_path


def test_reordered_columns_keep_their_names(spark, folder):
    rows = sorted(tuple(r) for r in scan_landed_csv(spark, str(folder)).collect())
    assert [r[:4] for r in rows] == [("CMD-1", "2024-01-02", 'Ada, "A"', "vis"), ("CMD-2", "2024-01-03", "Bob", "")]
    assert [r[4:8] for r in rows] == [("FR", "1", "12,50", "9"), ("BE", "2", "5", "9")] and rows[1][8] == "b.csv"


def test_new_and_missing_columns(spark, folder):
    (folder / "f.csv").write_text('canal,id_commande,client\nweb,CMD-3,"two\nlines"\n', encoding="utf-8")
    layers = fresh_layers("layouts")
    create_layers(spark, layers)
    table = load_changing_layouts(spark, str(folder), layers.table("bronze", "ventes"))
    assert set(table.columns) == {*SALES_COLUMNS, "canal", "_source_file"} and table.count() == 3
    row = table.filter("canal = 'web'").first()
    assert (row.id_commande, row.client, row.pays) == ("CMD-3", "two\nlines", None)


def test_many_files_are_listed_by_few_tasks(spark, tmp_path):
    for i in range(100):
        (tmp_path / f"name={i}.csv").mkdir()
        (tmp_path / f"name={i}.csv" / "part.csv").write_text(f"{USUAL}\nCMD-{i},2024-01-02,Ada,vis,FR,1,5,5\n", encoding="utf-8")
    context = spark.sparkContext
    context.setJobGroup("many files", "layouts of many files")
    rows = scan_landed_layouts(spark, str(tmp_path), name_column="name")
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("many files") for s in tracker.getJobInfo(j).stageIds]
    assert 1 < max(stage.numTasks for stage in stages if stage) <= 64
    assert rows.select("id_commande", "source_file").distinct().count() == 100
