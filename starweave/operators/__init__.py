"""Recommendation operators that take DataFrames and return DataFrames or fitted models.

Modules by area, in dependency order:

* Preprocessing: ``ratings``, ``profiles``, ``dictionaries``, ``matrix``, ``audit``, ``sketches``.
* Set similarity: ``sets``, ``jaccard`` (exact), ``buckets`` and ``lsh`` (banded), followed by
  ``estimates``, ``groups``, ``nearest`` and ``lsh_reports``.
* Neighbourhood models: ``histories``, ``co_ratings``, ``neighbor_graph``, ``fallbacks``,
  ``neighbors``, ``recommendations``.
* Learned models: ``features``, ``cells`` and ``boosting``; ``baseline`` and ``factors``.
* Ensembles: ``hybrid``, ``learned_blend``.
* Evaluation: ``evaluation``, ``cross_validation``, ``tuning``.
"""
