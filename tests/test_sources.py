"""Source declarations and selection."""

import pytest

from eventfold.sources.catalog import declared_sources, relation_tag, select_sources


def test_relation_tag_splits_at_first_underscore():
    assert relation_tag("web_cta_click") == "web.cta_click"
    assert relation_tag("server_identifies") == "server.identifies"
    assert relation_tag("Android_App_Error") == "android.app_error"


def test_include_wins_over_exclude_ignoring_case():
    srcs = declared_sources("/data")
    chosen = select_sources(srcs, include=["WEB"], exclude=["web"])
    assert sorted(s.relation for s in chosen) == ["web.cta_click", "web.email_submit", "web.pages", "web.tracks"]


def test_exclude_relation_and_repeats():
    srcs = declared_sources("/data")
    chosen = select_sources(srcs, exclude=["Web.Pages", "web.pages", "ios"])
    assert "web.pages" not in {s.relation for s in chosen}
    assert "ios.screens" not in {s.relation for s in chosen}
    assert len(chosen) == 5


def test_selecting_nothing_is_an_error():
    with pytest.raises(ValueError):
        select_sources(declared_sources("/data"), include=["nothing"])
