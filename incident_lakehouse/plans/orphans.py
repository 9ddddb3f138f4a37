"""Incidents that orphaned loss and market records most likely belong to: ids at most one edit apart.

Two ids are at most one edit apart only if they have a form in common: the id
itself, or the id without one of its characters.  So ids meet in a join on their
forms, and each pair that meets is compared; no id is compared with all others.

An id has a form more than it has characters, so the forms take many times the
room of the ids.  Both sides of the join are therefore dealt out by form, and none
is sent whole to every task, however small its ids were when Spark measured them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def forms(text: Column) -> Column:
    """Hashes of a text and of what is left of it without one character, each once."""
    places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    shorter = F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.array_distinct(F.transform(F.concat(F.array(text), shorter), lambda form: F.xxhash64(form)))


def orphan_links(orphans: DataFrame, incidents: DataFrame) -> DataFrame:
    """Link each orphaned id to the incident ids nearest to it, whatever their case.

    ``orphans`` has ``feed``, ``incident_id`` and its number of ``rows``; ``incidents`` has
    ``incident_id``.  ``edits`` is 0 or 1, and ids one edit away count only for
    orphans that equal none.  ``candidates`` says how many incidents an orphan is linked to.
    """
    known = incidents.where("incident_id IS NOT NULL").select("incident_id").distinct().withColumn("_known", F.lower("incident_id"))
    lost = orphans.select("feed", F.col("incident_id").alias("orphan_id"), F.col("rows").alias("records"), F.lower("incident_id").alias("_lost"))
    known_forms = known.select("incident_id", F.explode(forms(F.col("_known"))).alias("_form"))
    met = lost.withColumn("_form", F.explode(forms(F.col("_lost")))).join(known_forms.hint("merge"), "_form")
    edits = F.levenshtein("_lost", F.lower("incident_id"), 1).cast("long")
    near = met.withColumn("edits", edits).where("edits >= 0").select("feed", "orphan_id", "incident_id", "edits", "records").distinct()
    own = Window.partitionBy("feed", "orphan_id")
    nearest = near.withColumn("_least", F.min("edits").over(own)).where("edits = _least")
    return nearest.select("feed", "orphan_id", "incident_id", "edits", F.count(F.lit(1)).over(own).alias("candidates"), "records")
