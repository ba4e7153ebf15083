"""Small invented sequence rows with hand-derived expectations, and comparisons with reference SQL."""

import math
import os

import duckdb
from pyspark.sql import DataFrame, SparkSession

from genosurv.sources.metadata import METADATA_COLUMNS

TABLES = (
    "seq_metadata", "seq_metadata_updates", "registry_gz", "registry_pcr_21_22", "registry_pcr_22_23",
)


def data_dir(name: str) -> str:
    """Folder of one data scale (``sf0.001``, ``sf0.01``, ``sf0.1``) or ``odd``."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


# Ten invented sequences: accession, virus name, location, collection date,
# lineage, variant, substitutions.
FX1 = [
    ("S01", "hCoV-19/Russia/SPE-IRC-1/2022", "Europe / Russia / Saint Petersburg", "2022-01-01", "BA.1",
     "VOC Omicron GRA", "(Spike_D614G,Spike_N501Y,N_R203K)"),
    ("S02", "hCoV-19/Russia/SPE-IRC-2/2022", "Europe / Russia / Saint Petersburg", "2022-01-03", "BA.1.1.529",
     "VOC Omicron GRA", "(Spike_D614G,Spike_H69del)"),
    ("S03", "hCoV-19/Russia/SPE-LAB-3/2022", "Europe / Russia / Saint Petersburg", "2022-01-04", "AY.122",
     "VOC Delta GK", "(Spike_D614G,Spike_L452R)"),
    ("S04", "hCoV-19/Russia/MOW-LAB-4/2022", "Europe / Russia / Moscow", "2022-01-05", "B.1.617.2",
     "Former VOC Delta GK", "(Spike_L452R,NSP12_P323L)"),
    ("S05", "hCoV-19/Russia/MOW-IRC-5/2022", "Europe / Russia / Moscow", "2022-01", "BA.10", None, "()"),
    ("S06", "hCoV-19/Russia/CR-IRC-6/2022", "Europe / Crimea", "2022-02-07", "BA.5.2.1",
     "VOC Omicron GRA", "(Spike_D614G,Spike_ins214EPE)"),
    ("S07", "hCoV-19/Germany/BE-7/2022", "Europe / Germany / Berlin", "2022", "Unassigned", None, None),
    ("S08", "hCoV-19/Russia/MOW-LAB-8/2022", "Europe / Russia / Moscow", "2022-02-30", None, None,
     "(Spike_D614G)"),
    ("S09", "hCoV-19/Russia/MOSC-LAB-9/2022", "Europe / Russia / Moscow", "2022-02-08", "XBB.1.5", "VOI",
     "(Spike_D614G,Spike_N501Y)"),
    ("S10", "hCoV-19/Russia/SPE-IRC-10/2022", "Europe / Russia / Saint Petersburg", "2022-02-09", "BA.1.1",
     "VOC Omicron GRA", "(Spike_N501Y,Spike_N501T)"),
]

# Expected derived columns of FX1: region, own_lab, month, week, cut, group, variant name.
FX1_ENRICHED = {
    "S01": ("SPE", True, "2022-01", "2021-W52", "BA.1", "BA.1.*", "Omicron"),
    "S02": ("SPE", True, "2022-01", "2022-W01", "BA.1.1", "BA.1.*", "Omicron"),
    "S03": ("SPE", False, "2022-01", "2022-W01", "AY.122", "B.1.617.2 + AY.*", "Delta"),
    "S04": ("MOW", False, "2022-01", "2022-W01", "B.1.617", "B.1.617.2 + AY.*", "VOC"),
    "S05": ("MOW", True, "2022-01", None, "BA.10", "BA.10", None),
    "S06": ("Crimea", True, "2022-02", "2022-W06", "BA.5.2", "BA.5.*", "Omicron"),
    "S07": (None, False, None, None, "U", "Unassigned", None),
    "S08": ("MOW", False, "2022-02", None, None, None, None),
    "S09": (None, False, "2022-02", "2022-W06", "XBB.1.5", "XBB.*", None),
    "S10": ("SPE", True, "2022-02", "2022-W06", "BA.1.1", "BA.1.*", "Omicron"),
}


def fx1_frame(spark: SparkSession) -> DataFrame:
    """FX1 as a raw dump frame with all 21 text columns."""
    rows = []
    for acc, name, loc, date, lin, var, subs in FX1:
        row = {c: None for c in METADATA_COLUMNS}
        row.update(accession_id=acc, virus_name=name, location=loc, collection_date=date,
                   submission_date="2022-03-01", pango_lineage=lin, variant=var, aa_substitutions=subs,
                   type="betacoronavirus", host="Human", source_file="metadata_tsv_2022_03_01.tar.xz")
        rows.append(tuple(row[c] for c in METADATA_COLUMNS))
    schema = ", ".join(f"{c} string" for c in METADATA_COLUMNS)
    return spark.createDataFrame(rows, schema)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def assert_same(df, sql: str, tables_dir: str):
    """The Spark result equals the reference SQL result as a multiset of rows."""
    con = duck(tables_dir)
    rel = con.sql(sql)
    assert [c.lower() for c in rel.columns] == [c.lower() for c in df.columns]
    expected = sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=repr)
    got = rows_of(df)
    assert len(got) == len(expected)
    assert got == expected
