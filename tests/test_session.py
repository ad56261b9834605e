"""Session defaults and the shared folder used for checkpoints and written outputs."""

from orderlens.session import build_session, fresh_subfolder, shared_folder


def test_session_defaults_apply_to_the_running_session(spark):
    session = build_session()
    assert session.conf.get("spark.sql.session.timeZone") == "UTC"
    assert session.conf.get("spark.sql.adaptive.enabled") == "true"
    assert session.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"


def test_shared_folder_is_the_checkpoint_folder(spark):
    folder = shared_folder(spark)
    assert folder == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = fresh_subfolder(spark, "x"), fresh_subfolder(spark, "x")
    assert a != b and a.startswith(folder + "/x-")
