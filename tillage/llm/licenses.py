"""Licence scan of a tree of files.

Notices in file headers and licence files are recognised by the cosine similarity of sparse TF-IDF vectors to
known notices. A file without a notice of its own inherits the licence of its nearest ancestor
directory that has a licence file.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log, sqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillage.llm.license_texts import NOTICES
from tillage.llm.tables import cut, join_small

#: A passage with at least this similarity to a notice counts as that notice.
MIN_COSINE = 0.75
#: File names that declare the licence of their directory.
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-].*)?$"

#: Only passages with one of these (in any case) are compared; every notice has one.
MARKERS = ("licens", "licence", "copyright", "permission", "permitted", "public domain")
#: A number with its dots is one term, so that versions stay apart, and counts double.
_TERM = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
VERSION_WEIGHT = 2.0
#: A passage that says one of these where the notice does not is about another licence or none.
NEGATIONS = frozenset(("not", "no", "never", "nor", "neither"))
#: Paragraphs end at a line that is blank but for comment marks.
_BREAK = re.compile(r"\n[^\w\n]*\n")


def _marked(text: str) -> bool:
    lowered = text.lower()
    return any(m in lowered for m in MARKERS)


def _terms(text: str) -> Counter:
    return Counter(_TERM.findall(text.lower()))


class NoticeIndex:
    """TF-IDF vectors of known notices."""

    def __init__(self, notices: tuple[tuple[str, str], ...] = NOTICES):
        counts = [(name, _terms(text)) for name, text in notices]
        held = Counter(t for _, c in counts for t in c)
        self.rarity = {t: log((1 + len(counts)) / (1 + n)) + 1 for t, n in held.items()}
        self.unknown = log(1 + len(counts)) + 1
        self.vectors = [(name, self._vector(c)) for name, c in counts]

    def _vector(self, counts: Counter) -> dict[str, float]:
        raw = {t: n * self.rarity.get(t, self.unknown) * (VERSION_WEIGHT if t[0].isdigit() else 1.0) for t, n in counts.items()}
        norm = sqrt(sum(x * x for x in raw.values())) or 1.0
        return {t: x / norm for t, x in raw.items()}

    def similarities(self, passage: str) -> list[tuple[float, str]]:
        """Cosine of ``passage`` to each notice that it does not negate, with that notice's licence."""
        vector = self._vector(_terms(passage))
        denied = NEGATIONS & vector.keys()
        return [(sum(x * vector.get(t, 0.0) for t, x in v.items()), name) for name, v in self.vectors if denied <= v.keys()]

    def scan(self, text: str | None) -> tuple[str | None, float]:
        """The licence most similar to any line, paragraph or the whole of ``text``, with its cosine.

        There is none if nothing is similar enough, or if two licences are equally similar.
        """
        if not text or not _marked(text):
            return None, 0.0
        passages = {text, *filter(_marked, text.split("\n")), *filter(_marked, _BREAK.split(text))}
        found = [f for p in passages for f in self.similarities(p)]
        cosine = max((f[0] for f in found), default=0.0)
        names = {name for other, name in found if other > cosine - 1e-9}
        return (names.pop(), cosine) if cosine >= MIN_COSINE and len(names) == 1 else (None, cosine)


_index = NoticeIndex()


@F.arrow_udf(T.StructType().add("license", T.StringType()).add("cosine", T.DoubleType()))
def _notice(texts: pa.Array) -> pa.Array:
    found = [_index.scan(t.as_py()) for t in texts]
    return pa.StructArray.from_arrays(
        [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["license", "cosine"])


def _parent(path: str) -> Column:
    """The directory of a path; the empty string for a file at the top."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def file_licenses(files: DataFrame) -> DataFrame:
    """Per row of ``files`` (path, text): path, ``license``, its ``cosine`` and ``declared_in``.

    ``declared_in`` is the path of the file itself if its text has a notice, or else the nearest ancestor
    directory whose licence file has one; all three are null without any. Of several licence files
    in a directory the most similar counts, then the first by name. A null path inherits nothing. Null and
    empty texts have no notice, repeated rows are judged alike, and further columns are ignored.
    """
    scanned = cut(files.select(F.col("path").cast("string"), _notice(F.col("text").cast("string")).alias("own"))
                  .select("path", _parent("path").alias("directory"), "own.*"))
    declared = scanned.where(F.col("license").isNotNull() & F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENSE_FILE))
    declared = declared.groupBy(F.col("directory").alias("ancestor")).agg(
        F.max(F.struct("cosine", "license")).alias("inherited"))
    steps = F.split("directory", "/")
    above = scanned.where("license is null and path is not null").select("directory").distinct().select(
        "directory", F.explode(F.concat(F.array(F.lit("")), F.transform(
            F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, F.lit(1), n), "/")))).alias("ancestor"))
    nearest = cut(above.join(declared, "ancestor").groupBy("directory").agg(
        F.max(F.struct(F.length("ancestor").alias("depth"), "ancestor", "inherited")).alias("from")))
    own = F.col("license").isNotNull()
    return join_small(scanned, nearest, ["directory"]).select(
        "path", F.coalesce("license", "from.inherited.license").alias("license"),
        F.when(own, F.col("cosine")).otherwise(F.col("from.inherited.cosine")).alias("cosine"),
        F.when(own, F.col("path")).otherwise(F.col("from.ancestor")).alias("declared_in"))
