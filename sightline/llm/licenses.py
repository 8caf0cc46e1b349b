"""Find license notices in texts by conditional compression.

A block that repeats a template's wording compresses far better when the
template is given as a zstandard raw dictionary.  The templates are ranked by
the bytes they save on a block and compared with it word by word, best first,
until one is confirmed.  Words that tell one license from another, such as
names and versions, must agree.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from itertools import permutations
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.license_texts import TEMPLATES

#: Share of a template's words that may be missing or replaced.
TOLERANCE = 0.1
#: Templates of two licenses that share so much of the longer one differ in words that tell them apart.
RELATED = 0.7
_WORD = re.compile(r"[\w.+-]*\w")


def wording(text: str) -> list[str]:
    return [w.lower() for w in _WORD.findall(text)]


def differences(template: list[str], block: list[str]) -> tuple[list[str], list[str], int, int]:
    """Template words that the block lacks, words it has between those it shares, and where those start and end."""
    runs = [m for m in SequenceMatcher(None, template, block, autojunk=False).get_matching_blocks() if m.size]
    if not runs:
        return template, [], 0, 0
    missing, added, at, start = [], [], 0, runs[0].b
    end = start
    for m in runs:
        missing += template[at:m.a]
        added += block[end:m.b]
        at, end = m.a + m.size, m.b + m.size
    return missing + template[at:], added, start, end


def distinctive_words(templates: dict[str, tuple[str, ...]]) -> set[str]:
    """The words in which closely related templates of different licenses differ."""
    every = [(name, wording(text)) for name, texts in templates.items() for text in texts]
    found = set()
    for (name, own), (other, words) in permutations(every, 2):
        # Shared words are counted first, as lining up all pairs takes long.
        if name != other and (Counter(own) & Counter(words)).total() >= RELATED * max(len(own), len(words)):
            missing, added, *_ = differences(own, words)
            if len(own) - len(missing) >= RELATED * max(len(own), len(words)):
                found.update(missing, added)
    return found


def telling_words(templates: dict[str, tuple[str, ...]]) -> str:
    """A pattern that fits every text with a notice: of each template more words than a notice may lack.

    Words on licenses are taken first, then long ones, which are rare elsewhere.
    """
    picked = set()
    for text in (text for texts in templates.values() for text in texts):
        own = Counter(wording(text))
        ranked = sorted(own, key=lambda w: ("licen" not in w, not w[0].isalpha(), -len(w), w))
        allowed = TOLERANCE * own.total()
        while allowed >= 0:
            picked.add(ranked[0])
            allowed -= own[ranked.pop(0)]
    return "(?i)(?<![a-z0-9_])(?:" + "|".join(re.escape(w) for w in sorted(picked)) + ")(?![a-z0-9_])"


#: A block without any of these words holds no notice.
CANDIDATE = telling_words(TEMPLATES)


class Notice(NamedTuple):
    """Where a notice starts and ends, its license, the bytes that the template saves, and how many words differ."""

    start: int
    end: int
    license: str
    bytes_saved: int
    words_missing: int
    words_added: int


class Scanner:
    def __init__(self, templates: dict[str, tuple[str, ...]]):
        import zstandard as z

        self.plain = z.ZstdCompressor(level=3)
        self.likely = re.compile(telling_words(templates))
        self.distinctive = distinctive_words(templates)
        self.templates = [(name, wording(text), z.ZstdCompressor(level=3, dict_data=z.ZstdCompressionDict(
            " ".join(wording(text)).encode(), dict_type=z.DICT_TYPE_RAWCONTENT))) for name, texts in templates.items() for text in texts]
        self.longest = int((1 + TOLERANCE) * max(len(own) for _, own, _ in self.templates)) + 1

    def best(self, words: list[str]) -> Notice | None:
        """The confirmed template closest to the words; places are word numbers."""
        data, counts = " ".join(words).encode(), Counter(words)
        size = len(self.plain.compress(data))
        ranked = sorted(((size - len(packer.compress(data)), len(own), name, own) for name, own, packer in self.templates), reverse=True)
        found, least = [], 1
        for saved, _, name, own in ranked:
            # Templates that save as much as the first one confirmed are looked at too.
            if saved < least:
                break
            allowed = TOLERANCE * len(own)
            if len(own) - (Counter(own) & counts).total() > allowed:
                continue
            missing, added, start, end = differences(own, words)
            if len(missing) + len(added) <= allowed and not any(w in self.distinctive or w[0].isdigit() for w in missing + added):
                found.append((len(missing) + len(added) - len(own), Notice(start, end, name, saved, len(missing), len(added))))
                least = max(least, saved)
        return min(found)[1] if found else None

    def within(self, words: list[str]) -> list[Notice]:
        """All notices among the words: the best one, and those before and after it."""
        left, out = [(0, len(words))], []
        while left:
            low, high = left.pop()
            if found := self.best(words[low:high]):
                # Among several notices another template may come first than for this one alone.
                start, end = low + found.start, low + found.end
                if alone := self.best(words[start:end]):
                    found, start, end = alone, start + alone.start, start + alone.end
                out.append(found._replace(start=start, end=end))
                left += [(low, start), (end, high)]
        return sorted(out)


def notices(scanner: Scanner, text: str) -> Iterator[Notice]:
    """All notices of a text, paragraph by paragraph; places are characters.

    Long blocks are gone through in steps as long as the longest notice, each
    seen with the step behind it, so the time grows with the text.
    """
    for part in re.finditer(r"[^\n]+(?:\n[^\n]+)*", text):
        if not scanner.likely.search(part.group()):
            continue
        places = [*_WORD.finditer(text, part.start(), part.end())]
        words, at, step = [p.group().lower() for p in places], 0, scanner.longest
        while at < len(words):
            window = words[at:at + 2 * step]
            following = at + step
            if scanner.likely.search(text, places[at].start(), places[at + len(window) - 1].end()):
                for found in scanner.within(window):
                    if found.start < step:
                        first, last = at + found.start, at + found.end
                        yield found._replace(start=places[first].start(), end=places[last - 1].end())
                        following = max(following, last)
            at = following


def _scanned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    scanner = Scanner(TEMPLATES)
    for batch in batches:
        rows = []
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            rows += [(doc, *notice) for notice in notices(scanner, text.as_py())]
        names = ("doc_id", "start", "end", "license", "bytes_saved", "words_missing", "words_added")
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64())
        yield pa.record_batch({n: pa.array(v, k) for n, k, v in zip(names, kinds, zip(*rows) if rows else [[]] * 7)})


def find_licenses(docs: DataFrame) -> DataFrame:
    """One row per license notice: doc_id, start and end character, license, and how it differs.

    A notice is a part of a paragraph whose words are those of a template but
    for ``TOLERANCE``; a paragraph may hold several.  Null and empty texts have none.  Repeated rows give
    repeated results; other columns are ignored.
    """
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(F.col("text").rlike(CANDIDATE))
            .mapInArrow(_scanned, "doc_id long, start long, end long, license string, bytes_saved long, words_missing long, words_added long"))


def license_notices_report(spark, data_dir: str) -> DataFrame:
    """All license notices in ``documents``."""
    return find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
