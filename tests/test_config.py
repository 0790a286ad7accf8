"""Where runs keep their tables: the shared folder named by the session."""

from paymart.config import run_folder, shared_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, checkpoint_dir):
        self.checkpoint_dir = checkpoint_dir

    def getCheckpointDir(self):
        return self.checkpoint_dir


class _Session:
    """A stand-in for a session, holding only the settings these functions read."""

    def __init__(self, values, checkpoint_dir=None):
        self.conf = _Conf(values)
        self.sparkContext = _Context(checkpoint_dir)


def test_the_configured_checkpoint_folder_wins():
    session = _Session({"spark.checkpoint.dir": "hdfs://nn/shared/", "spark.sql.warehouse.dir": "file:/w"})
    assert shared_root(session) == "hdfs://nn/shared"


def test_the_context_checkpoint_folder_is_next():
    assert shared_root(_Session({"spark.sql.warehouse.dir": "file:/w"}, "s3a://b/ck")) == "s3a://b/ck"


def test_the_warehouse_folder_is_the_last_resort():
    assert shared_root(_Session({"spark.sql.warehouse.dir": "file:/w/"})) == "file:/w"


def test_each_run_gets_a_new_folder():
    session = _Session({"spark.checkpoint.dir": "/shared"})
    first, second = run_folder(session, "job"), run_folder(session, "job")
    assert first != second and first.startswith("/shared/paymart-runs/job-")
