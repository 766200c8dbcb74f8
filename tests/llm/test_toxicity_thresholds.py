"""Languages' rejection thresholds on made-up texts, some of them labelled wrongly on purpose."""

from __future__ import annotations

from credlift.llm.toxicity import fit_classifier


def test_thresholds_follow_from_all_clean_texts(spark):
    rows = [(i, f"garden river {i % 50} stone", "en", 0) for i in range(3000)]
    rows += [(i, "vile awful scum today", "en", 1) for i in range(3000, 3400)]
    rows += [(i, f"garden river {i % 50} stone", "de", 0) for i in range(4000, 4100)]
    # toxic texts labelled clean: 3 of 3,000 and 20 of 120
    rows += [(i, "vile awful scum today", "en", 0) for i in range(5000, 5003)]
    rows += [(i, "vile awful scum today", "de", 0) for i in range(6000, 6020)]
    model = fit_classifier(spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int"), fit_rows=400)
    assert model.score(["vile awful scum today"])[0] > 0.6
    assert model.thresholds == {"en": 0.5}
