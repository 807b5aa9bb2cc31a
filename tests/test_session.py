"""The shared work folder comes from the session; only local sessions fall back to a temporary one."""

import pytest

from pingsmith.session import fresh_dir, work_root


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" and self.value else default


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path + "/ctx"


class _Session:
    """A stand-in exposing only what the work-folder lookup reads."""

    def __init__(self, master, setting=None):
        self.conf = _Conf(setting)
        self.sparkContext = _Context(master)


def test_setting_is_used_as_is():
    s = _Session("yarn", "hdfs://shared/work/")
    assert work_root(s) == "hdfs://shared/work"
    assert fresh_dir(s, "job").startswith("hdfs://shared/work/job-")


def test_cluster_without_setting_refuses():
    with pytest.raises(RuntimeError):
        work_root(_Session("yarn"))


def test_local_without_setting_gets_a_temporary_folder():
    s = _Session("local[4]")
    root = work_root(s)
    assert root and s.sparkContext.getCheckpointDir().startswith(root)
    assert work_root(s) == s.sparkContext.getCheckpointDir()
