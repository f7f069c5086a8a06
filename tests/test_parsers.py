"""Tests for parsing raw input lines. The malformed lines are synthetic."""

import pytest
from starweave.schema import LINES_SCHEMA, USER
from starweave.sources import parsers
from starweave.sources.literals import create_small_df
from starweave.sources.readers import read_profiles
from tests.support import assert_same_rows, write_lines

RATING_LINES = {
    "user,business,stars": "header",
    "u,b,4": ("u", "b", 4.0),
    ' u ,"b", +.5e1 ,more,fields': (" u ", '"b"', 5.0),
    "u,b,-3.": ("u", "b", -3.0),
    "": "short",
    "u,b": "short",
    "u;b;4": "short",
    ",b,4": "missing_id",
    "u,,x": "missing_id",
    "USER,BUSINESS,STARS": "bad_stars",
    **{
        f"u,b,{text}": "bad_stars"
        for text in ["", "NaN", "Infinity", "1e999", "4 stars", "4d"]
    },
    **{
        f"u,b,{text}": "bad_stars" for text in ["0x1p2", "\t4", "４", ".", '"4"', "1_0"]
    },
}


def make_profile_line(user='"u"', count="3", stars="4.5", more=""):
    return f'{{"user_id": {user}, "review_count": {count}, "average_stars": {stars}{more}}}'


PROFILE_LINES = {
    make_profile_line(): ("u", 3, 4.5),
    f" \t{make_profile_line(stars='4')} ": ("u", 3, 4.0),
    make_profile_line(user=r'" \u00e9\""', stars="45e-1"): (' é"', 3, 4.5),
    make_profile_line(count=str(2**63 - 1)): ("u", 2**63 - 1, 4.5),
    make_profile_line(more=', "old": {"user_id": "v", "review_count": "x"}'): (
        "u",
        3,
        4.5,
    ),
    make_profile_line(more=', "user_id": "v", "USER_ID": "w"'): ("v", 3, 4.5),
    make_profile_line(count='"x"', more=', "review_count": 9'): ("u", 9, 4.5),
    **dict.fromkeys(
        [
            "",
            "null",
            "7",
            '"u"',
            "[]",
            f"[{make_profile_line()}]",
            make_profile_line()[:-1],
        ],
        "malformed",
    ),
    **{
        make_profile_line() + suffix: "malformed"
        for suffix in ["x", "]", ",", "{}", ",{}"]
    },
    make_profile_line(stars="NaN"): "malformed",
    make_profile_line().replace('"', "'"): "malformed",
    "{}": "missing_id",
    make_profile_line().upper(): "missing_id",
    **{
        make_profile_line(user=value): "missing_id"
        for value in ['""', "7", "null", '["u"]']
    },
    **{
        make_profile_line(count=value): "bad_value"
        for value in ['"3"', "3.0", "3e0", "null", str(2**63)]
    },
    **{
        make_profile_line(stars=value): "bad_value"
        for value in ['"4.5"', "null", "true", "1e999"]
    },
    make_profile_line(more=', "review_count": null'): "bad_value",
}


def get_parse_results(spark, parse, lines):
    """Map each line to its parsed fields if it is valid, or to its status otherwise."""
    lines_df = create_small_df(
        spark, [(n, "file", line) for n, line in enumerate(lines)], LINES_SCHEMA
    )
    results = {}
    for line, (_, _, status, *fields, _) in zip(
        lines, sorted(parse(lines_df).collect()), strict=True
    ):
        assert status == "ok" or set(fields) == {None}
        results[line] = tuple(fields) if status == "ok" else status
    return results


def test_parse_rating_lines(spark):
    assert (
        get_parse_results(spark, parsers.parse_rating_lines, RATING_LINES)
        == RATING_LINES
    )


def test_parse_profile_lines(spark):
    actual = get_parse_results(
        spark,
        lambda lines_df: parsers.parse_profile_lines(lines_df, USER),
        PROFILE_LINES,
    )
    assert actual == PROFILE_LINES


def test_read_profiles_accepts_same_lines_as_parser(spark, tmp_path, caplog):
    path = write_lines(tmp_path / "user.json", PROFILE_LINES)
    numbered_results = enumerate(PROFILE_LINES.values(), 1)
    valid_rows = [
        (n, *fields) for n, fields in numbered_results if isinstance(fields, tuple)
    ]
    assert_same_rows(read_profiles(spark, path, USER).dropna(), valid_rows)
    n_rejected = len(PROFILE_LINES) - len(valid_rows)
    assert f"{n_rejected} lines of {path} are not valid profiles" in caplog.messages
