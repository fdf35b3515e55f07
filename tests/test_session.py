"""What is shipped to workers, and where work tables go."""

import zipfile
from types import SimpleNamespace

import pytest
from ticklake.session import checkpoint_root, package_archive


def test_archive_holds_the_package(tmp_path):
    names = zipfile.ZipFile(package_archive(str(tmp_path))).namelist()
    assert "ticklake/session.py" in names and all(n.endswith(".py") for n in names)


def test_a_cluster_needs_a_shared_folder():
    unset = SimpleNamespace(get=lambda key, default=None: "/w" if key.endswith("warehouse.dir") else default)
    session = lambda master: SimpleNamespace(conf=unset, sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None))
    assert checkpoint_root(session("local[4]")) == "/w/ticklake-work"
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError):
            checkpoint_root(session(master))
