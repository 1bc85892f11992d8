import pytest


@pytest.fixture
def url(spark, tmp_path):
    """JDBC URL of an empty embedded Derby database that runs in Spark's JVM and opens no port."""
    spark.sparkContext._jvm.System.setProperty(
        "derby.stream.error.file", f"{tmp_path}/derby.log"
    )
    return f"jdbc:derby:memory:{tmp_path.name};create=true"
