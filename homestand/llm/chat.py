"""Render conversations as training text, with round-trip validation of every turn.

Each turn is rendered, parsed back and compared with its source. If they differ, because the text contains a control
string or something that looks like an escape sequence, rendering is retried with stricter escaping. Text without
conflicts is left unchanged. Implemented entirely in Spark SQL.
"""

import itertools
import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homestand.llm.grouping import broadcast_if_small
from homestand.sources.storage import materialize

_TURN_TYPE = "struct<role: string, text: string>"
_ESCAPE = "&"


def _default_role_markers() -> dict[str, tuple[str, str]]:
    return {
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[ASST]", "</s>"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template with the grammar ``begin (prefix content suffix)*``, where content has no control strings.

    ``markers`` maps each known role to its prefix and suffix. Any other role name is written between the first
    two strings of ``other_role``, and the third ends its turn. A control string is escaped by replacing its
    first character with a numeric character reference, as in ``&#91;INST]``.
    """

    begin: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(
        default_factory=_default_role_markers
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    trained_role: str = "assistant"

    def __post_init__(self):
        if any(
            not control or re.match(r"[&#;0-9]", control) for control in self.controls
        ):
            raise ValueError(
                "a control string must not be empty or start with a character of an escape"
            )
        if any(
            prefix.startswith(other)
            for prefix, other in itertools.permutations(self._openers, 2)
        ):
            raise ValueError("no opener may start with another")
        if self.trained_role not in self.markers:
            raise ValueError("the trained role needs markers")

    @property
    def controls(self) -> list[str]:
        return [
            self.begin,
            *self.other_role,
            *(marker for pair in self.markers.values() for marker in pair),
        ]

    @property
    def _openers(self) -> list[str]:
        return [self.other_role[0], *(prefix for prefix, _ in self.markers.values())]

    @property
    def _leads(self) -> list[str]:
        return sorted({control[0] for control in self.controls})

    def escapes(self) -> list[Callable[[Column], Column]]:
        """Return escaping strategies, weakest first: none, control strings, and also existing escape sequences."""

        def escape_controls(text: Column) -> Column:
            for first_char in self._leads:
                lookahead = _regex_alternation(
                    control[1:] for control in self.controls if control[0] == first_char
                )
                text = F.regexp_replace(
                    text,
                    f"{re.escape(first_char)}(?={lookahead})",
                    _to_char_reference(first_char),
                )
            return text

        def escape_all(text: Column) -> Column:
            lookahead = _regex_alternation(
                _to_char_reference(character)[1:]
                for character in [*self._leads, _ESCAPE]
            )
            return escape_controls(
                F.regexp_replace(
                    text, f"{_ESCAPE}(?={lookahead})", _to_char_reference(_ESCAPE)
                )
            )

        return [lambda text: text, escape_controls, escape_all]

    def unescape(self, content: Column) -> Column:
        for character in [*self._leads, _ESCAPE]:
            content = F.replace(
                content, F.lit(_to_char_reference(character)), F.lit(character)
            )
        return content

    def render_turn(self, role: Column, content: Column) -> Column:
        prefix, separator, suffix = map(F.lit, self.other_role)
        rendered = F.concat(prefix, role, separator, content, suffix)
        for name, (prefix, suffix) in self.markers.items():
            rendered = F.when(
                role == name, F.concat(F.lit(prefix), content, F.lit(suffix))
            ).otherwise(rendered)
        return rendered

    def parse_turn(self, rendered: Column) -> Column:
        """Parse a rendered turn into ``(role, text)``, or null if it is malformed."""
        pattern = _regex_alternation(self.controls)

        def extract_between(prefix: str, suffix: str) -> tuple[Column, Column]:
            content = F.substr(
                rendered,
                F.lit(len(prefix) + 1),
                F.length(rendered) - len(prefix + suffix),
            )
            return rendered.startswith(prefix) & rendered.endswith(suffix), content

        def build_turn(role: Column, content: Column) -> Column:
            return F.when(
                ~content.rlike(pattern),
                F.struct(role.alias("role"), self.unescape(content).alias("text")),
            )

        prefix, separator, suffix = self.other_role
        has_markers, body = extract_between(prefix, suffix)
        name, content = (
            F.get(F.split(body, re.escape(separator), 2), index) for index in (0, 1)
        )
        parsed = F.when(
            has_markers & ~name.rlike(pattern), build_turn(self.unescape(name), content)
        )
        for role, markers in self.markers.items():
            has_markers, content = extract_between(*markers)
            parsed = F.when(has_markers, build_turn(F.lit(role), content)).otherwise(
                parsed
            )
        return parsed.cast(_TURN_TYPE)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into turns. Malformed turns are null; the result is null if ``begin`` is missing."""
        segments = F.split(formatted, f"(?={_regex_alternation(self._openers)})")
        turns = F.transform(F.slice(segments, 2, F.size(segments)), self.parse_turn)
        return F.when(F.get(segments, 0) == self.begin, turns)

    def masked_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Concatenate the unescaped text of all loss spans. Slicing by byte offset keeps this linear-time."""

        def extract_spans(data: Column) -> Column:
            return F.transform(
                loss_spans,
                lambda span: self.unescape(
                    F.substr(data, span.first_byte + 1, span.n_bytes).cast("string")
                ),
            )

        return F.array_join(
            F.transform(F.array(formatted.cast("binary")), extract_spans)[0], ""
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 4096,
) -> DataFrame:
    """Render ``(conv_id, turn, role, text)`` rows as ``(conv_id, part, n_turns, n_escaped, formatted, loss_spans)``.

    Each part covers ``turns_per_part`` turn numbers and can be parsed on its own. A typical conversation fits in
    one part, while a very long one is split across rows and tasks. ``loss_spans`` locates the trained role's
    content in ``formatted`` using 0-based offsets, in both code points and UTF-8 bytes.

    Turns are ordered by number, nulls last, then by rendered text. A null role or text is treated as empty,
    duplicate rows are kept as separate turns, and rows with a null ``conv_id`` form one conversation. The job fails
    if a turn does not round-trip under any escaping strategy, which only an ambiguous template can cause.
    """
    source = turns.select(
        "conv_id",
        F.floor(F.col("turn").cast("decimal(20)") / turns_per_part)
        .cast("bigint")
        .alias("part"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    rendered = _render_with_round_trip_check(source, template)
    sort_keys = [F.isnull("turn").alias("unnumbered"), F.col("turn"), F.col("rendered")]
    window = (
        Window.partitionBy("conv_id", "part")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix, suffix = template.markers[template.trained_role]

    def get_span(length_fn: Callable[[Column], Column]) -> tuple[Column, Column]:
        preceding_length = F.coalesce(
            F.sum(length_fn(F.col("rendered"))).over(window), F.lit(0)
        )
        content_length = length_fn(F.col("rendered")) - length_fn(
            F.lit(prefix + suffix)
        )
        return (
            preceding_length + length_fn(F.lit(template.begin + prefix)),
            content_length,
        )

    fields = zip(
        [*get_span(F.length), *get_span(F.octet_length)],
        ["first_char", "n_chars", "first_byte", "n_bytes"],
    )
    span = F.when(
        F.col("is_trained"), F.struct(*(column.alias(name) for column, name in fields))
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct(*sort_keys)))["rendered"]
    return (
        rendered.withColumn("span", span)
        .groupBy("conv_id", "part")
        .agg(
            F.count("*").alias("n_turns"),
            F.count_if("is_escaped").alias("n_escaped"),
            F.concat(F.lit(template.begin), F.array_join(sorted_turns, "")).alias(
                "formatted"
            ),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
    )


def audit_conversations(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute checksums for each conversation using only its formatted text and loss mask.

    ``turns_sha256`` hashes the role and text of each parsed turn, each followed by a line feed. ``loss_sha256``
    hashes the ``loss_chars`` code points in the loss spans. Single-part conversations are hashed before the shuffle.
    SHA-256 digests cannot be merged, so a multi-part conversation's parsed text must be collected into one row.
    """
    multipart = (
        parts.groupBy(F.col("conv_id").alias("divided_id")).count().filter("count > 1")
    )
    multipart = broadcast_if_small(materialize(multipart, "divided-conversations"))
    formatted = F.col("formatted")
    is_multipart = F.col("count").isNotNull()
    parsed = (
        parts.select(
            "conv_id",
            "part",
            "formatted",
            "loss_spans",
            template.parse(formatted).alias("turns"),
        )
        .withColumn(
            "transcript",
            F.expr(
                r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
            ),
        )
        .withColumn("loss", template.masked_text(formatted, F.col("loss_spans")))
        .join(multipart, F.col("conv_id").eqNullSafe(F.col("divided_id")), "left")
    )

    def compute_digest(column: str) -> Column:
        texts = F.sort_array(
            F.collect_list(
                F.when(is_multipart, F.struct(F.isnull("part"), "part", column))
            )
        )[column]
        return F.coalesce(
            F.max(F.when(~is_multipart, F.sha2(column, 256))),
            F.sha2(F.array_join(texts, ""), 256),
        )

    return parsed.groupBy("conv_id").agg(
        F.sum(F.size(F.array_compact("turns"))).alias("n_turns"),
        compute_digest("transcript").alias("turns_sha256"),
        F.sum(F.length("loss")).alias("loss_chars"),
        compute_digest("loss").alias("loss_sha256"),
        F.sum(F.length(formatted)).alias("formatted_chars"),
    )


def _render_with_round_trip_check(
    source: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Render each turn with the weakest escaping strategy that round-trips through the parser."""
    role, text = F.col("role"), F.col("text")

    def try_render(escape: Callable[[Column], Column]) -> Column:
        candidate = F.array(template.render_turn(escape(role), escape(text)))
        return F.get(
            F.filter(
                candidate,
                lambda rendered: template.parse_turn(rendered) == F.struct(role, text),
            ),
            0,
        )

    error = F.raise_error("a turn does not survive the template's round trip")
    turns = source.withColumn(
        "rendered", F.coalesce(*map(try_render, template.escapes()), error)
    )
    return turns.select(
        "conv_id",
        "part",
        "turn",
        (role == template.trained_role).alias("is_trained"),
        (F.col("rendered") != template.render_turn(role, text)).alias("is_escaped"),
        "rendered",
    )


def _regex_alternation(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, strings))


def _to_char_reference(character: str) -> str:
    return f"{_ESCAPE}#{ord(character)};"
