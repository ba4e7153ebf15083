"""Hot keys: one region with a third of all rows and one accession repeated
thousands of times. Results stay exact and the plans aggregate map-side
before shuffling."""

import random

from pyspark.sql import functions as F

from genosurv.operators.dumps import latest_versions
from genosurv.operators.enrichment import enrich
from genosurv.operators.prevalence import region_prevalence
from genosurv.sources.metadata import METADATA_COLUMNS, clean_metadata


def _skewed(spark, n=6000):
    """Invented dump rows: a third in region MOW, 2000 copies of one accession."""
    rng = random.Random(7)
    rows = []
    for i in range(n):
        region = "MOW" if i % 3 == 0 else rng.choice(["SPE", "NVS", "KDA", "SVE"])
        acc = "EPI_ISL_HOT" if i < 2000 else f"EPI_ISL_{i}"
        r = {c: None for c in METADATA_COLUMNS}
        r.update(accession_id=acc, virus_name=f"hCoV-19/Russia/{region}-LAB-{i}/2022",
                 location="Europe / Russia / X", collection_date=f"2022-0{1 + i % 9}-1{i % 10}",
                 submission_date=f"2022-10-{10 + i % 20}", pango_lineage=rng.choice(["BA.5.2", "BQ.1.1", "XBB.1.5"]),
                 source_file=f"metadata_tsv_2023_0{7 + i % 3}_01.tar.xz")
        rows.append(tuple(r[c] for c in METADATA_COLUMNS))
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in METADATA_COLUMNS)).repartition(8)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_region_prevalence_is_exact_and_partial(spark):
    raw = _skewed(spark)
    df = enrich(clean_metadata(raw))
    got = {(r.region, r.bucket): (r.volume, r["count"]) for r in region_prevalence(df, ["XBB*"], "month").collect()}
    local = [r.asDict() for r in df.select("region", "collection_month", "pango_lineage").collect()]
    expected = {}
    for r in local:
        key = (r["region"], r["collection_month"])
        v, c = expected.get(key, (0, 0))
        expected[key] = (v + 1, c + int(r["pango_lineage"].startswith("XBB")))
    assert got == expected
    plan = _plan(region_prevalence(df, ["XBB*"], "month"))
    assert plan.index("partial_count") > plan.index("Exchange")


def test_hot_accession_is_reduced_before_the_shuffle(spark):
    raw = _skewed(spark)
    latest = latest_versions(raw)
    rows = {r.accession_id: r for r in latest.collect()}
    hot = [r.asDict() for r in raw.filter(F.col("accession_id") == "EPI_ISL_HOT").collect()]
    best = max(hot, key=lambda r: (r["source_file"][13:23], r["submission_date"], r["virus_name"]))
    assert rows["EPI_ISL_HOT"].virus_name == best["virus_name"]
    assert len(rows) == raw.select("accession_id").distinct().count()
    plan = _plan(latest)
    assert "partial_max" in plan
