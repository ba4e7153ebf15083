"""Archive scan: tar.xz members, bare .tsv.xz, header binding and errors."""

import io
import lzma
import tarfile
import tempfile

import pytest

from genosurv.plans.extraction import ingest_raw_dumps
from genosurv.sources.archives import archive_paths, scan_archives

# invented dump rows
HEADER = "Accession ID\tVirus name\tPango lineage\tUnknown"
ROWS = ["S1\thCoV-19/Russia/SPE-IRC-1/2022\tBA.1\tx", 'S2\t"a ""b"""\tNA\t']


def _tar(path, members):
    with tarfile.open(path, "w:xz") as tar:
        for name, text in members:
            data = text.encode()
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))


def test_scan_many_archives(spark):
    folder = tempfile.mkdtemp(prefix="arch-")
    body = "\n".join([HEADER] + ROWS) + "\n"
    _tar(f"{folder}/a.tar.xz", [("notes.txt", "invented\n"), ("metadata.tsv", body)])
    _tar(f"{folder}/b.tar.xz", [("dump/metadata.tsv", body)])
    with lzma.open(f"{folder}/c.tsv.xz", "wt") as f:
        f.write(body)
    df = scan_archives(spark, archive_paths(spark, f"{folder}/*.xz"),
                       columns=["accession_id", "pango_lineage", "virus_name", "clade"])
    rows = sorted((r.accession_id, r.pango_lineage, r.virus_name, r.clade) for r in df.collect())
    assert rows == sorted([("S1", "BA.1", "hCoV-19/Russia/SPE-IRC-1/2022", None),
                           ("S2", "NA", 'a "b"', None)] * 3)


@pytest.mark.parametrize("case", ["no member name", "missing member", "unknown suffix"])
def test_scan_errors(spark, case):
    folder = tempfile.mkdtemp(prefix="arch-")
    _tar(f"{folder}/a.tar.xz", [("other.tsv", HEADER + "\n")])
    path, member = {
        "no member name": (f"file://{folder}/a.tar.xz", None),
        "missing member": (f"file://{folder}/a.tar.xz", "metadata.tsv"),
        "unknown suffix": (f"file://{folder}/a.txt", "metadata.tsv"),
    }[case]
    if case == "unknown suffix":
        open(f"{folder}/a.txt", "w").write("x\n")
    with pytest.raises(Exception):
        scan_archives(spark, [path], member=member).collect()


def test_mixed_dumps_keep_unknown_columns(spark, tmp_path):
    # Invented dumps: columns in another order, and one that only the archive has.
    (tmp_path / "a.tsv").write_text("Virus name\tAccession ID\tSequence length\nv1\tE1\t29,871\nv2\tE2\t100\n")
    member = tmp_path / "metadata.tsv"
    member.write_text("Accession ID\tSampling strategy\tVirus name\nE3\tRandom\tv3\n")
    with tarfile.open(tmp_path / "b.tar.gz", "w:gz") as tar:
        tar.add(member, "metadata.tsv")
    typed = ingest_raw_dumps(spark, [str(tmp_path / "a.tsv"), str(tmp_path / "b.tar.gz")])
    found = {(r.accession_id, r.virus_name, r.sequence_length, r.source_file, r.sampling_strategy) for r in typed.collect()}
    assert found == {("E2", "v2", 100, "a.tsv", None), ("E3", "v3", None, "b.tar.gz", "Random")}
