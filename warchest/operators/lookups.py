"""Decoding coded fields with the publisher's codebooks."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from warchest.codes import CODEBOOKS, CODED_FIELDS
from warchest.functions.literals import label_or_null, is_in
from warchest.operators.joins import balanced_join

INLINE_ENTRIES = 500


class Codebooks:
    """The codebooks in ``entries``: rows of ``codebook``, ``code`` and ``description``.

    Up to ``inline_entries`` entries are written into the plan as literals. The test for a listed code then reaches
    the Parquet scan, an unused label costs nothing, and no join blurs the planner's size estimate of a master table.
    Larger codebooks, and those that repeat a code, are joined instead, with the same result.
    """

    def __init__(
        self, entries: DataFrame, inline_entries: int = INLINE_ENTRIES
    ) -> None:
        self.entries = entries
        self._inline_entries = inline_entries

    def decode(
        self, rows: DataFrame, *fields: str, keep_unlisted: bool = False
    ) -> DataFrame:
        """Add the label of each coded field. A null or unlisted code drops its row unless ``keep_unlisted``."""
        for field in fields:
            codebook = CODED_FIELDS[field]
            _, label = CODEBOOKS[codebook]
            if self._labels is None:
                listed = self.entries.filter(f"codebook = '{codebook}'")
                lookup = listed.selectExpr(
                    f"code AS {field}", f"description AS {label}"
                )
                rows = balanced_join(
                    rows, lookup, [field], "left" if keep_unlisted else "inner"
                )
            else:
                labels = self._labels.get(codebook, {})
                listed = rows if keep_unlisted else rows.filter(is_in(field, labels))
                rows = listed.selectExpr(
                    "*", f"{label_or_null(field, labels)} AS {label}"
                )
        return rows

    @cached_property
    def _labels(self) -> dict[str, dict[str, str]] | None:
        coded = self.entries.filter("code IS NOT NULL").select(
            "codebook", "code", "description"
        )
        entries = coded.take(self._inline_entries + 1)
        if len(entries) > self._inline_entries or len(
            {entry[:2] for entry in entries}
        ) < len(entries):
            return None
        labels: dict[str, dict[str, str]] = {}
        for codebook, code, description in entries:
            labels.setdefault(codebook, {})[code] = description
        return labels
