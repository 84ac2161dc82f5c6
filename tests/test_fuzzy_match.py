"""Probable same-person records found through folded, phonetic and e-mail keys (records made up for the test)."""

from pyspark.sql import functions as F

from strata.operators.graph import connected_components
from strata.plans.quality import fuzzy_identity_links


def test_variants_of_one_person_group_together(spark):
    rows = [
        (1, "Inês", "Ramos", "1990-05-01", "ines.ramos12@mail.test"),
        (2, "Ines", "RAMOS ", "1990-05-01", "other@mail.test"),       # accents and case
        (3, "Inez", "Ramoss", "1990-05-01", None),                     # a typo that keeps the sound
        (4, "Ana", "Lima", "1985-01-01", "ines.ramos@elsewhere.test"),  # other person, other birth date
        (5, "Bruna", "Costa", "1990-05-01", "inesramos99@web.test"),   # changed e-mail, same birth date
        (6, "", "", None, None),                                        # nothing to match on
    ]
    df = spark.createDataFrame(rows, "id long, firstname string, lastname string, dob string, email string")
    groups = {r["id"]: r["component"] for r in connected_components(fuzzy_identity_links(df)).collect()}
    assert groups[1] == groups[2] == groups[3] == groups[5] == 1
    assert groups[4] == 4 and 6 not in groups
