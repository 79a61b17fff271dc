import json

import pytest

from tapehouse.operators import frames
from tapehouse.plans import streams
from tapehouse.sources.table import Table
from tests import models
from tests.builders import at, append_input_files, frame, listing, table
from tests.support import values

LISTINGS = [listing(1, {"AA": [{"conid": 1, "expirationDate": 20250320}]})]
COMPLETE_QUOTE_FIELDS = {
    "31": "10.5",
    "7059": 2,
    "55": "AA",
    "6509": "R",
    "_updated": models.millis(at(0)),
}


def quote(frame_id, fields, conid=1, **columns):
    return frame(
        frame_id, {"topic": f"smd+{conid}", "conid": conid} | fields, **columns
    )


# Synthetic frames, deliberately partial or malformed, paired with their expected outcomes.
QUOTE_CASES = [
    (quote(1, {"31": "9"}), "incomplete"),
    (quote(2, COMPLETE_QUOTE_FIELDS | {"31": None}), (9.0, 2.0, None)),
    (quote(3, {"7697": "120.7K", "other": []}, conid="1"), (9.0, 2.0, 120)),
    (quote(4, {"31": "C46.3"}), "bad_number"),
    (quote(5, {"7059": "3"}), "bad_number"),
    (quote(6, {"31": 1e7}), (1e7, 3.0, 120)),
    (quote(7, {}, source_system_name="another"), "incomplete"),
    (quote(8, COMPLETE_QUOTE_FIELDS, conid=2), "unlisted"),
    (quote(9, COMPLETE_QUOTE_FIELDS, conid=1.5), "no_conid"),
    (frame(10, '{"topic":"smd+1","conid":1'), "unreadable"),
    (frame(11, {"topic": 5, "conid": 1}), "unreadable"),
    (frame(12, None), "unreadable"),
    (frame(13, {"topic": "SMD+1", "conid": 1, "31": "1"}), None),
    (quote(14, {}), (1e7, 3.0, 120)),
    (quote(15, {"_updated": 1e30}), "bad_number"),
]
EXPECTED_TICKS = [
    (row["frame_id"], *outcome)
    for row, outcome in QUOTE_CASES
    if isinstance(outcome, tuple)
]
DROPPED = [
    (row["frame_id"], outcome)
    for row, outcome in QUOTE_CASES
    if isinstance(outcome, str)
]


def test_forward_filled_fields_persist_across_restarts_and_redeliveries(
    spark, tmp_path
):
    rows = [row for row, _ in QUOTE_CASES]
    append_input_files(tmp_path, contract_listings=LISTINGS)
    for batch in (rows[:4], rows[2:13], [rows[3], *rows[9:]]):
        ticks = streams.stream_normalize_ticks(
            spark, append_input_files(tmp_path, raw_frames=batch), tmp_path
        )
    assert values(ticks, "frame_id", "price", "size", "open_interest") == EXPECTED_TICKS
    assert (
        values(
            Table(spark, tmp_path / "tick_normalizer/ticks_unqualified").read(),
            "frame_id",
            "reason",
        )
        == DROPPED
    )
