"""Test cloning a SparkSession and rebinding DataFrames between sessions."""

from filmlake.session import rebind_to_session, clone_session, start_session


def test_cloned_session_inherits_config_without_modifying_original(spark, setting):
    setting("spark.sql.session.timeZone", "Asia/Kolkata")
    cloned_session = clone_session(spark, {"spark.sql.shuffle.partitions": "3"})
    assert cloned_session.conf.get("spark.sql.session.timeZone") == "Asia/Kolkata"
    assert [
        session.conf.get("spark.sql.shuffle.partitions")
        for session in (cloned_session, spark)
    ] == ["3", "8"]

    df = rebind_to_session(spark, cloned_session.range(2))
    assert df.sparkSession is spark and df.count() == 2


def test_clone_session_tolerates_cluster_config_set_after_startup(spark):
    assert (
        start_session(settings={"spark.executor.memory": "3g"}).conf.get(
            "spark.executor.memory"
        )
        == "3g"
    )
    assert clone_session(spark, {}).range(2).count() == 2
