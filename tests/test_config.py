"""Report parameters and their command-line overrides."""

import json

import pytest

from reelrank.config import ReportConfig, parse_count


@pytest.mark.parametrize("text,value", [("10", 10), (" 25 ", 25), ("+3", 3), ("0", 0), (7, 7)])
def test_whole_numbers(text, value):
    assert parse_count("top_n", text) == value


@pytest.mark.parametrize("text", ["-1", "1.0", "1e3", "ten", "", "١٢", True, None, 2.5, -4])
def test_rejected(text):
    with pytest.raises(ValueError):
        parse_count("top_n", text)


def test_overrides_apply_over_the_file(tmp_path):
    path = tmp_path / "config.json"
    path.write_text(json.dumps({"title_basic": "a", "top_n": 10, "minimum_votes": "500", "output_path": "out"}))
    config = ReportConfig.from_file(str(path)).with_overrides(["minimum_votes=1000", "title_basic=b", "categories=actor,director"])
    assert (config.top_n, config.minimum_votes, config.paths["title_basic"], config.output_path) == (10, 1000, "b", "out")
    assert config.categories == ("actor", "director")


@pytest.mark.parametrize("item", ["colour=blue", "noequals", "=5", "input_format=csv"])
def test_bad_override_items(item):
    with pytest.raises(ValueError):
        ReportConfig().with_overrides([item])
