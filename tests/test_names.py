"""Name keys: worked cases for scraped and roster names, and the alias step."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rosterflow.functions import names
from rosterflow.operators import keys

# Default alias table of the live refresh: scraped key -> roster key.
DEFAULT_ALIASES = [
    ("TED POTTER JR", "TED POTTER JR."),
    ("BILLY HURLEY III", "BILLY HURLEY"),
    ("SAMUEL STEVENS", "SAM STEVENS"),
]

# Scraped names as a live page writes them; apart from the alias entries they are made up for
# the test.
SCRAPED = [
    ("Ash, Kim", "KIM ASH"),
    ("Van-Ash, Mary-Jo", "MARYJO VANASH"),
    ("Birch (SH), Lee", "LEE BIRCH"),
    ("Birch, Lee (SH)", "LEEBIRCH"),
    ("Cole (Old Course), Al", "AL COLE (OLD COURSE)"),
    ("Cole (A-B), Al", "AL COLE (AB)"),
    ("Öst (Å), Åsa", "ÅSA ÖST"),
    ("Weiß, Jo", "JO WEISS"),
    ("Potter Jr, Ted", "TED POTTER JR."),
    ("Hurley III, Billy", "BILLY HURLEY"),
    ("Stevens, Samuel", "SAM STEVENS"),
    (" Tab ,\tSpace ", "SPACE TAB"),
    ("Ash", None),
    ("Ash, Jr., Kim", None),
]


def test_scraped_keys(spark):
    rows = spark.createDataFrame(
        [(i, raw) for i, (raw, _) in enumerate(SCRAPED)], "row_pos long, raw_name string"
    )
    aliases = spark.createDataFrame(DEFAULT_ALIASES, "from_key string, to_key string")
    got = dict(
        (r.row_pos, r.player_key)
        for r in keys.keyed_rows(rows, aliases).select("row_pos", "player_key").collect()
    )
    assert [got[i] for i in range(len(SCRAPED))] == [k for _, k in SCRAPED]


def test_alias_applies_once_without_chaining(spark):
    rows = spark.createDataFrame([(0, "B, A")], "row_pos long, raw_name string")
    aliases = spark.createDataFrame([("A B", "C D"), ("C D", "E F")], "from_key string, to_key string")
    (row,) = keys.keyed_rows(rows, aliases).collect()
    assert row.player_key == "C D"


@pytest.mark.parametrize(
    "name,key",
    [
        ("Sam Stevens", "SAM STEVENS"),
        ("kim ash", "KIM ASH"),
        ("Lee Birch ", "LEE BIRCH "),
        ("Mary-Jo Van-Ash", "MARYJO VANASH"),
        ("Jo Weiß", "JO WEISS"),
        ("Ann–Lee", "ANN–LEE"),
        ("", ""),
    ],
)
def test_roster_keys(spark, name, key):
    df = spark.createDataFrame([(name,)], "name string")
    assert df.select(names.roster_key(F.col("name"))).first()[0] == key


def test_board_dedup_last_row_wins(spark):
    board = spark.createDataFrame(
        [
            (1, 1, 0, "Ash, Kim", "1", "-9", "F", "-4", "90%"),
            (1, 1, 1, "Stevens, Samuel", "T2", "E", "12", "+1", "80%"),
            (1, 1, 2, "Ash (SH), Kim", "T2", "E", "9", "-1", "70%"),
            (1, 1, 3, "Birch, Lee", "4", "+2", "F", "+2", "60%"),
        ],
        "snapshot_id long, event_id long, row_pos long, raw_name string, place string, "
        "total_score string, thru_hole string, today_score string, perc_make_cut string",
    )
    aliases = spark.createDataFrame(DEFAULT_ALIASES, "from_key string, to_key string")
    got = {r.player_key: (r.row_pos, r.place) for r in keys.board_dedup(board, aliases).collect()}
    assert got == {"KIM ASH": (2, "T2"), "SAM STEVENS": (1, "T2"), "LEE BIRCH": (3, "4")}
