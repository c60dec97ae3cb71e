"""The fill-in-the-middle (FIM) transformation, which moves the middle of a text to the end (Bavarian et al., 2022).

Instead of tokenizing the texts, each byte is classified by the unit it terminates, and a wavelet matrix indexes the
classes of a whole batch. Rank queries count the units, binary search on those ranks finds both split points, and
ranks of other classes convert byte offsets to code points. Sampling, assembly and restoration run in Spark SQL.
The transformation needs one scan and no shuffle, and split points are deterministic across task retries.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.functions.rules import first_matching_rule
from yearbook.llm.tasks import configure_arrow_batch_size, iter_text_slices
from yearbook.llm.wavelet_matrix import WaveletMatrix

# Bytes are classified by what they terminate: nothing, a character within a word, a word, whitespace, or a line.
_BYTE_CLASSES = _NOTHING, _LETTER, _WORD, _SPACE, _LINE = range(5)
# The byte classes that terminate each unit type. The end of a text also terminates a unit. A token is a word with
# its leading whitespace, or the trailing whitespace after the last word.
UNITS = {
    "token": (_WORD,),
    "line": (_LINE,),
    "character": (_LETTER, _WORD, _SPACE, _LINE),
}

_CUT_FIELDS = ["n", "prefix_chars", "middle_chars"]
# Segment order for each FIM format.
_SEGMENT_ORDERS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: ``percent`` of texts are split at unit boundaries, and ``spm_percent`` of those put the suffix first.

    ``prefix``, ``suffix`` and ``middle`` are the sentinel tokens prepended to the segments.
    """

    seed: int = 42
    percent: int = 50
    spm_percent: int = 80
    unit: str = "token"
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        if self.unit not in UNITS or not (
            0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100
        ):
            raise ValueError(f"{self} is out of range")
        pairs = list(product(self.sentinels, repeat=2))
        has_overlap = any(
            a.startswith(b[start:]) for a, b in pairs for start in range(1, len(b))
        )
        if has_overlap or sum(a in b for a, b in pairs) > len(self.sentinels):
            raise ValueError(
                "sentinels that overlap could also arise where one of them meets the text"
            )

    @property
    def sentinels(self) -> tuple[str, str, str]:
        """The prefix, suffix and middle sentinel tokens."""
        return self.prefix, self.suffix, self.middle


def fill_in_middle(
    documents: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply FIM to (doc_id, text) rows, adding the unit count ``n``, the ``form`` and the training ``output``.

    The form is ``psm`` (prefix, suffix, middle), ``spm`` or ``plain``. Both split points are sampled uniformly from
    the unit boundaries, so any segment may be empty. ``prefix_chars`` and ``middle_chars`` count code points, and are
    null for plain texts. All randomness derives from a SHA-256 of the seed and doc_id, so duplicate rows get the same output.

    Null texts are treated as empty. Empty texts stay plain, as do texts containing a sentinel, which could not be
    restored otherwise. Texts are never truncated. A null doc_id is hashed as an empty string. Existing columns are
    preserved unless an output column has the same name. Empty input returns no rows.
    """
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{config.seed}:"), F.col("doc_id").cast("string")), 256
    )
    input_cols = (
        F.struct("*").alias("row"),
        F.coalesce("text", F.lit("")).alias("text"),
        digest.alias("digest"),
    )
    random_ints = [
        F.conv(F.substring("digest", 8 * index + 1, 8), 16, 10).cast("long")
        for index in range(4)
    ]
    text = F.col("text")
    has_sentinel = F.exists(
        F.lit(list(config.sentinels)), lambda sentinel: text.contains(sentinel)
    )
    form = first_matching_rule(
        plain=(text == "") | (random_ints[2] % 100 >= config.percent) | has_sentinel,
        spm=random_ints[3] % 100 < config.spm_percent,
        otherwise="psm",
    )
    configure_arrow_batch_size(documents.sparkSession)
    cuts = _cuts(config.unit)(text, *random_ints[:2])
    with_cuts = documents.select(*input_cols).select(
        "row", "text", form.alias("form"), cuts.alias("cuts")
    )

    prefix_chars = F.col("cuts.prefix_chars")
    middle_chars = F.col("cuts.middle_chars")
    segments = {
        "prefix": F.substr(text, F.lit(1), prefix_chars),
        "middle": F.substr(text, prefix_chars + 1, middle_chars),
        "suffix": F.substr(text, prefix_chars + middle_chars + 1),
    }
    output = F.when(F.col("form") == "plain", text)
    for name, order in _SEGMENT_ORDERS.items():
        parts = [
            part
            for segment in order
            for part in (F.lit(getattr(config, segment)), segments[segment])
        ]
        output = output.when(F.col("form") == name, F.concat(*parts))
    row = F.col("row").withField("n", F.col("cuts.n")).withField("form", F.col("form"))
    for name in _CUT_FIELDS[1:]:
        row = row.withField(name, F.when(F.col("form") != "plain", F.col("cuts")[name]))
    return with_cuts.select(row.withField("output", output).alias("row")).select(
        "row.*"
    )


def restore(
    output: Column, form: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Reconstruct the original text from the ``output`` and ``form`` columns of `fill_in_middle`."""
    text = F.when(form == "plain", output)
    for name, order in _SEGMENT_ORDERS.items():
        segments = {}
        for segment, next_segment in zip(order, [*order[1:], None]):
            remainder = F.substring_index(output, getattr(config, segment), -1)
            segments[segment] = (
                F.substring_index(remainder, getattr(config, next_segment), 1)
                if next_segment
                else remainder
            )
        text = text.when(
            form == name,
            F.concat(segments["prefix"], segments["middle"], segments["suffix"]),
        )
    return text


def locate_cuts(texts: pa.Array, random_ints: np.ndarray, unit: str) -> pa.Array:
    """Return each text's unit count and its prefix and middle lengths in code points.

    ``random_ints`` holds two values per text, which determine the split points.
    """
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset :][: len(texts) + 1].astype(
        np.int64
    )
    content = np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]]
    starts = offsets[:-1] - offsets[0]
    ends = offsets[1:] - offsets[0]
    byte_classes = WaveletMatrix(_classify_bytes(content), len(_BYTE_CLASSES))

    # A text's last byte always terminates a unit. Ignore its class, which depends on the start of the next text.
    n_units = byte_classes.count(UNITS[unit], starts, np.maximum(ends - 1, starts)) + (
        ends > starts
    )
    middle_starts, middle_ends = byte_classes.select(
        UNITS[unit], np.sort(random_ints % (n_units[:, None] + 1)).T, starts, ends
    )
    lengths = [
        byte_classes.count(UNITS["character"], *span)
        for span in ((starts, middle_starts), (middle_starts, middle_ends))
    ]
    return pa.StructArray.from_arrays([n_units, *lengths], _CUT_FIELDS)


def _cuts(unit: str):
    def compute_cuts(
        texts: pa.Array, first_random: pa.Array, second_random: pa.Array
    ) -> pa.Array:
        random_ints = np.column_stack(
            [first_random.to_numpy(), second_random.to_numpy()]
        )
        results = []
        for text_slice in iter_text_slices(texts):
            results.append(
                locate_cuts(text_slice, random_ints[: len(text_slice)], unit)
            )
            random_ints = random_ints[len(text_slice) :]
        return pa.concat_arrays(results)

    return F.arrow_udf(
        compute_cuts, f"STRUCT<{', '.join(f'{name} BIGINT' for name in _CUT_FIELDS)}>"
    )


def _classify_bytes(content: np.ndarray) -> np.ndarray:
    """Classify each UTF-8 byte by the unit it terminates. Only ASCII whitespace is recognized."""
    is_space = (content == 0x20) | ((content >= 0x09) & (content <= 0x0D))
    byte_classes = np.full(len(content), _LETTER, np.uint8)
    byte_classes[:-1][is_space[1:]] = _WORD
    byte_classes[:-1][content[1:] >> 6 == 0b10] = _NOTHING
    byte_classes[is_space] = _SPACE
    byte_classes[content == 0x0A] = _LINE
    return byte_classes
