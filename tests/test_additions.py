"""Typed dump scan over mixed files, registry schemes from configuration,
and report pivots."""

import datetime
import gzip
import io
import tarfile
import tempfile

import pytest
import yaml

from fixtures import fx1_frame
from genosurv.operators.enrichment import enrich
from genosurv.operators.prevalence import lineage_share, pivot_region_time, pivot_time_lineage, region_prevalence
from genosurv.operators.registry import RegistryScheme, harmonize
from genosurv.sources.metadata import METADATA_COLUMNS, clean_metadata, scan_metadata

# Registry configuration as the cleaner reads it (invented column names).
SCHEME_YAML = """
columns: [source_id, name, address, age, sample_date, result]
fix-dates: [age, sample_date]
tables:
  gz:
    read: {usecols: [Last, First, Town, Street, Age, Sampled]}
    concat: {Name: [Last, First], Address: [Town, Street]}
    rename: {Name: name, Address: address, Age: age, Sampled: sample_date}
"""


def test_scheme_from_config_cleans_golden_rows(spark):
    scheme = RegistryScheme.from_config(yaml.safe_load(SCHEME_YAML), "gz")
    schema = ("Last string, First string, Town string, Street string, "
              "Age struct<text string, number double, stamp timestamp_ntz>, "
              "Sampled struct<text string, number double, stamp timestamp_ntz>")
    # invented registry rows with stray spaces and spreadsheet-typed cells
    rows = [
        (" Alpha", "One  Two", "Northtown", "Main St", (None, None, datetime.datetime(1900, 2, 14)),
         (None, 44562.0, None)),
        ("Beta", None, None, "Side St ", ("1905-06-07", None, None),
         (None, None, datetime.datetime(2022, 2, 3, 10, 0))),
    ]
    got = sorted(tuple(r) for r in harmonize(spark.createDataFrame(rows, schema), scheme).collect())
    assert got == [("gz", "Alpha One Two", "Northtown Main St", "46", "2022-01-01", None),
                   ("gz", "Beta", "Side St", "1985", "2022-02-03", None)]


def test_scheme_needs_columns():
    with pytest.raises(ValueError):
        RegistryScheme.from_config({"columns": ["a"], "tables": {"x": {"read": {}}}}, "x")


def _tsv(columns, rows):
    return "\n".join(["\t".join(columns)] + ["\t".join("" if v is None else v for v in r) for r in rows]) + "\n"


def test_scan_metadata_mixes_formats(spark):
    folder = tempfile.mkdtemp(prefix="dumps-")
    raw = fx1_frame(spark).collect()
    rows = [tuple(r) for r in raw]
    cols = list(METADATA_COLUMNS)
    open(f"{folder}/a.tsv", "w").write(_tsv(cols, rows[:4]))
    with gzip.open(f"{folder}/b.tsv.gz", "wt") as f:
        f.write(_tsv(cols[::-1], [r[::-1] for r in rows[4:7]]))
    data = _tsv(cols, rows[7:]).encode()
    with tarfile.open(f"{folder}/c.tar.xz", "w:xz") as tar:
        info = tarfile.TarInfo("metadata.tsv")
        info.size = len(data)
        tar.addfile(info, io.BytesIO(data))
    typed = scan_metadata(spark, [f"{folder}/a.tsv", f"{folder}/b.tsv.gz", f"file://{folder}/c.tar.xz"])
    assert sorted(r.accession_id for r in typed.collect()) == sorted(r[0] for r in rows)
    with pytest.raises(ValueError):
        scan_metadata(spark, [f"{folder}/a.txt"])


def test_pivots_fill_gaps_with_zero(spark):
    df = enrich(clean_metadata(fx1_frame(spark)))
    cells = region_prevalence(df, ["BA.1", "BA.1.*"], "month")
    matrix = {r["region"]: (r["2022-01"], r["2022-02"]) for r in pivot_region_time(cells, ["2022-01", "2022-02"]).collect()}
    assert matrix == {"SPE": (67, 100), "MOW": (0, 0), "Crimea": (0, 0)}
    shares = lineage_share(df, 0.2, "month")
    wide = {r["bucket"]: r.asDict() for r in pivot_time_lineage(shares, ["BA.1.*", "B.1.617.2 + AY.*", "Другое"]).collect()}
    assert wide["2022-02"]["B.1.617.2 + AY.*"] == 0.0 and wide["2022-01"]["BA.1.*"] == 0.4
