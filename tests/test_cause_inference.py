"""Causes learned from explanations: what must hold for any data, on made-up explanations."""

from __future__ import annotations

import random

import pytest

from gridlake.plans.cause_inference import cause_inference_accuracy, infer_unknown_causes

SILVER = "edb string, interruption_identifier string, start_datetime timestamp, explanation string, is_unplanned boolean, cause_normalised string"
WORDS = {"Vegetation": "tree branch orchard", "Wildlife": "possum bird nest", "Adverse Weather": "storm gusts snow"}


@pytest.fixture(scope="module")
def known():
    rng = random.Random(4)
    rows = [(cause, " ".join(rng.choices(words.split(), k=4))) for cause, words in WORDS.items() for _ in range(100)]
    # One category is far more frequent than the others, and one word is rare.
    return rows + [("Vegetation", "tree branch")] * 3000 + [("Wildlife", "Heron!")]


def _silver(spark, rows):
    return spark.createDataFrame([("A", str(i), None, text, True, cause) for i, (cause, text) in enumerate(rows)], SILVER)


def test_words_of_one_category_name_it(spark, known):
    asked = {"heron": "Wildlife", "Heron.": "Wildlife", " SNOW  storm\n": "Adverse Weather", "snow storm": "Adverse Weather",
             "orchard": "Vegetation", "nest heron possum bird": "Wildlife"}
    rows = known + [("Unknown", text) for text in asked] + [("Unknown", None), ("Unknown", "  ")]
    found = infer_unknown_causes(_silver(spark, rows)).collect()
    assert {r.explanation: r.proposed_cause for r in found} == asked and len(found) == len(asked)
    assert all(0 <= r.confidence <= 1 for r in found)
    same = [r.confidence for r in found if r.explanation.strip().lower().split() == ["snow", "storm"]]
    assert len(set(same)) == 1


def test_without_known_causes_nothing_is_proposed(spark):
    row, = infer_unknown_causes(_silver(spark, [("Unknown", "tree")])).collect()
    assert (row.proposed_cause, row.confidence) == (None, None)
    assert cause_inference_accuracy(_silver(spark, [("Unknown", "tree")])).first().held_out_rows == 0


def test_accuracy_on_held_out_explanations(spark):
    rng = random.Random(6)
    rows = [(cause, " ".join(rng.choices((words + " line fault crew").split(), k=7)) + f" {i}")
            for cause, words in WORDS.items() for i in range(150)]
    report = cause_inference_accuracy(_silver(spark, rows)).first()
    assert report.held_out_rows > 50 and report.accuracy > 0.95 and report.most_frequent_accuracy < 0.6
