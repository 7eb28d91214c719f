"""Scale settings: partitions sized from the input."""

from gridfare.session import scale_settings


def test_scale_settings_size_partitions_from_input():
    tb = 100 * 1024 ** 4
    settings = scale_settings(tb, cores=8000)
    assert int(settings["spark.sql.shuffle.partitions"]) == 819_200
    small = scale_settings(10 * 1024 ** 2, cores=8)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
