"""Scale settings grow with the input."""

from civispark.session import MB, scale_settings


def test_partitions_follow_input_size():
    small = scale_settings(10 * MB, 8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = scale_settings(10 * 1024**4, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 10 * 1024**4 // (256 * MB)
    huge = scale_settings(10**14, 8)
    assert int(huge["spark.sql.shuffle.partitions"]) == -(-(10**14) // (256 * MB))
