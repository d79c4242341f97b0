import json

import pytest

from tests.oracle import duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def _bundle(*resources):
    return json.dumps({"resourceType": "Bundle", "entry": [{"fullUrl": "urn:x", "resource": r} for r in resources]})


def test_files_on_disk_keep_their_names(spark, tmp_path):
    from tributary.sources.files import scan_binary_objects

    (tmp_path / "a b+c.json").write_text(_bundle({"resourceType": "Patient", "name": [{"family": "Z", "given": ["Q"]}]}))
    (tmp_path / "zero.json").write_bytes(b"")
    (tmp_path / "skip.txt").write_text("x")
    files = scan_binary_objects(spark, str(tmp_path), "*.json")
    names = sorted(r.file_name for r in files.collect())
    # Spark's file sources do not list zero-byte files; a landed zero-byte bundle is
    # audited only when it arrives as a (file_name, content) row.
    assert names == ["a b+c.json"]
