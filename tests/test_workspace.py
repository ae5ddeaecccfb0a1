"""Tests for the Spark configuration that reduces disk usage."""

import pytest

from rollbook.sources.workspace import LOW_DISK_CONFIG, sparing_disk


def test_low_disk_config_preserves_user_settings_and_is_reverted_on_error(spark):
    session = spark.newSession()
    cleanup_key, codec_key = LOW_DISK_CONFIG
    session.conf.set(codec_key, "gzip")
    with pytest.raises(RuntimeError), sparing_disk(session):
        assert (session.conf.get(cleanup_key), session.conf.get(codec_key)) == (
            "true",
            "gzip",
        )
        raise RuntimeError
    assert (session.conf.get(cleanup_key, None), session.conf.get(codec_key)) == (
        None,
        "gzip",
    )
