"""Archive copies of files with awkward names, between storages. File contents are made up."""

import pytest
from pyarrow import fs

from transitlake.sources import archive

NAME = "feed a+b%20c é#1?.csv"


@pytest.mark.parametrize("uri,expected", [
    (f"s3://bucket/zone/raw/{NAME}", ("s3://bucket/", f"zone/raw/{NAME}")),
    (f"hdfs://host:9000/raw/{NAME}", ("hdfs://host:9000/", f"raw/{NAME}")),
    ("s3://bucket", ("s3://bucket/", "")),
])
def test_names_are_not_read_as_part_of_the_uri(uri, expected):
    assert archive.split_uri(uri) == expected


def test_copy_keeps_the_source_and_is_done_once(tmp_path):
    source, target = tmp_path / "raw" / NAME, tmp_path / "Archive" / NAME
    source.parent.mkdir()
    source.write_bytes(b"a,b\r\n1,2")
    assert archive.copy_one(str(source), f"file://{target}") == (8, "copied")
    assert archive.copy_one(str(source), str(target)) == (8, "already_archived")
    assert target.read_bytes() == source.read_bytes() == b"a,b\r\n1,2"


def test_copy_between_two_filesystems(tmp_path, monkeypatch):
    for side in ("here", "there"):
        (tmp_path / side).mkdir()
    (tmp_path / "here" / NAME).write_bytes(b"rows")
    stores = {f"{s}://store/": (fs.SubTreeFileSystem(str(tmp_path / s), fs.LocalFileSystem()), "") for s in ("here", "there")}
    monkeypatch.setattr(archive, "_filesystem", lambda uri: (stores[archive.split_uri(uri)[0]][0], archive.split_uri(uri)[1]))
    assert archive.copy_one(f"here://store/{NAME}", f"there://store/day 1/{NAME}") == (4, "copied")
    assert (tmp_path / "there" / "day 1" / NAME).read_bytes() == b"rows"
