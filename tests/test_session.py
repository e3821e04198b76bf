"""Tests that temporary config overrides restore the caller's session settings on exit."""

from hoplake.session import settings, settings_if_unset

OWN = "spark.hoplake.test.own"
UNSET = "spark.hoplake.test.unset"


def test_existing_settings_take_precedence_and_temporary_settings_are_reverted(spark):
    def get_conf_values() -> list[str | None]:
        return [spark.conf.get(key, None) for key in (OWN, UNSET)]

    with settings(spark, {OWN: "the caller's"}):
        with settings_if_unset(spark, {OWN: "a default", UNSET: "a default"}):
            assert get_conf_values() == ["the caller's", "a default"]
        assert get_conf_values() == ["the caller's", None]
    assert get_conf_values() == [None, None]
