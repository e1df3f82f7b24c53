"""Chat templates: a small sandboxed template language, compiled to Python closures.

A template is text with ``{{ expression }}`` and these tags::

    {% for name in expression %} ... {% endfor %}
    {% if expression %} ... {% elif expression %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}

``generation`` marks what the model is to learn to write.  Expressions know
literals, names, ``message.field``, comparisons, ``and``, ``or``, ``not``, ``+``
and calls of the functions in ``FUNCTIONS``; anything else is an error when the
template is compiled.  Parts without a name are evaluated once, at that time.
"""

from __future__ import annotations

import ast
import functools
import hashlib
import itertools
import operator
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Turns in the style of ChatML.  Only the assistant's own words bear loss.
CHAT_TEMPLATE = """\
{% for message in messages %}{{ "<|im_start|>" + escape_line(message.role) }}
{% if message.role == "assistant" %}{% generation %}{{ escape(message.text) }}{% endgeneration %}\
{% else %}{{ escape(message.text) }}{% endif %}<|im_end|>
{% endfor %}"""


def escape(text: str | None) -> str:
    """Put a backslash into every ``<|``, so that no text can pass for a control string."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text or "")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_line(text: str | None) -> str:
    """``escape``, and line ends as well, for a value that ends at the end of its line."""
    return escape((text or "").replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_line(text: str) -> str:
    return re.sub(r"\\(n|\\)", lambda m: "\n" if m[1] == "n" else "\\", unescape(text))


FUNCTIONS: dict[str, Callable] = {
    "escape": escape, "escape_line": escape_line, "trim": lambda text: (text or "").strip(),
    "upper": lambda text: (text or "").upper(), "lower": lambda text: (text or "").lower(),
}
_COMPARE = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.In: lambda a, b: a in b,
            ast.NotIn: lambda a, b: a not in b}

Fragment = tuple[str, bool]  # text, and whether the model is to learn it
Render = Callable[[dict, bool], Iterator[Fragment]]


class TemplateError(ValueError):
    """The template uses something that the language does not have."""


def _expression(node: ast.AST) -> Callable[[dict], object]:
    """A closure for an expression; a constant one is folded."""
    match node:
        case ast.Constant(value):
            return _constant(value)
        case ast.Name(name):
            return lambda scope: scope[name]
        case ast.Attribute(value, field) if not field.startswith("_"):
            of = _expression(value)
            return lambda scope: of(scope)[field]
        case ast.Call(ast.Name(name), [argument], []) if name in FUNCTIONS:
            parts, apply = [_expression(argument)], FUNCTIONS[name]
        case ast.BinOp(left, ast.Add(), right):
            parts, apply = [_expression(left), _expression(right)], lambda a, b: str(a or "") + str(b or "")
        case ast.Compare(left, [test], [right]) if type(test) in _COMPARE:
            parts, apply = [_expression(left), _expression(right)], _COMPARE[type(test)]
        case ast.UnaryOp(ast.Not(), operand):
            parts, apply = [_expression(operand)], operator.not_
        case ast.BoolOp(test, values):
            parts = [_expression(value) for value in values]
            stop = isinstance(test, ast.Or)
            return lambda scope: functools.reduce(lambda a, b: a if bool(a) == stop else b(scope), parts[1:],
                                                  parts[0](scope))
        case _:
            raise TemplateError(f"not allowed in a template: {ast.unparse(node)}")
    if all(hasattr(part, "constant") for part in parts):
        return _constant(apply(*(part.constant for part in parts)))
    return lambda scope: apply(*(part(scope) for part in parts))


def _constant(value) -> Callable[[dict], object]:
    def get(scope):
        return value

    get.constant = value
    return get


def _parse_expression(source: str) -> Callable[[dict], object]:
    try:
        return _expression(ast.parse(source.strip(), mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"not an expression: {source}") from error


def _text(value: str) -> Render:
    def render(scope, learned):
        yield value, learned

    render.constant = value
    return render


def _sequence(parts: list[Render]) -> Render:
    """Parts one after the other, neighbouring constant texts joined."""
    joined: list[Render] = []
    for constant, group in itertools.groupby(parts, lambda part: hasattr(part, "constant")):
        group = list(group)
        joined += [_text("".join(part.constant for part in group))] if constant else group
    return lambda scope, learned: itertools.chain.from_iterable(part(scope, learned) for part in joined)


def _output(value: Callable[[dict], object]) -> Render:
    if hasattr(value, "constant"):
        return _text(str(value.constant))
    return lambda scope, learned: iter([(str(v) if (v := value(scope)) is not None else "", learned)])


def _loop(name: str, items: Callable, body: Render) -> Render:
    return lambda scope, learned: (f for item in items(scope) for f in body({**scope, name: item}, learned))


def _choice(branches: list[tuple[Callable, Render]]) -> Render:
    def render(scope, learned):
        return next((body(scope, learned) for test, body in branches if test(scope)), iter(()))

    return render


def _block(tokens: list[str], ends: tuple[str, ...]) -> tuple[Render, str]:
    """Parts up to one of the closing tags, and that tag."""
    parts: list[Render] = []
    while tokens:
        token = tokens.pop(0)
        if token.startswith("{{"):
            parts.append(_output(_parse_expression(token[2:-2])))
        elif not token.startswith("{%"):
            parts += [_text(token)] if token else []
        else:
            tag, _, rest = token[2:-2].strip().partition(" ")
            if tag in ends:
                return _sequence(parts), f"{tag} {rest}"
            if tag == "for" and (loop := re.fullmatch(r"\s*([A-Za-z]\w*)\s+in\s+(.+)", rest)):
                parts.append(_loop(loop[1], _parse_expression(loop[2]), _block(tokens, ("endfor",))[0]))
            elif tag == "if":
                branches, test = [], _parse_expression(rest)
                while test:
                    body, end = _block(tokens, ("elif", "else", "endif"))
                    branches.append((test, body))
                    kind, _, rest = end.partition(" ")
                    test = {"elif": lambda: _parse_expression(rest), "else": lambda: _constant(True)}.get(
                        kind, lambda: None)()
                parts.append(_choice(branches))
            elif tag == "generation":
                body = _block(tokens, ("endgeneration",))[0]
                parts.append(functools.partial(lambda body, scope, learned: body(scope, True), body))
            else:
                raise TemplateError(f"unknown or misplaced tag: {token}")
    if ends:
        raise TemplateError(f"missing {' or '.join(ends)}")
    return _sequence(parts), ""


@functools.lru_cache(maxsize=16)
def compile_template(source: str) -> Callable[[dict], Iterator[Fragment]]:
    """A function from names and their values to rendered ``(text, learned)`` fragments."""
    tokens = re.split(r"(\{\{.*?\}\}|\{%.*?%\})", source, flags=re.DOTALL)
    if unclosed := next((text for text in tokens[::2] if re.search(r"\{[{%]", text)), None):
        raise TemplateError(f"unclosed tag: {unclosed}")
    render, _ = _block(tokens, ())
    return lambda scope: render(scope, False)


def render_conversation(template: str, messages) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text, and the character spans under the loss mask."""
    texts, spans, at = [], [], 0
    for text, learned in compile_template(template)({"messages": messages}):
        texts.append(text)
        if learned and text:
            spans.append((at, at + len(text)))
        at += len(text)
    return "".join(texts), spans


def parse_conversation(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn, read back from what ``CHAT_TEMPLATE`` made."""
    for role, text in re.findall(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", formatted, re.DOTALL):
        yield unescape_line(role), unescape(text)


def _ordered_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def format_conversations(turns: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """``conv_id``, ``formatted`` and ``loss_spans`` for every conversation.

    ``turns`` has a row for each turn: ``conv_id``, ``turn``, ``role`` and
    ``text``.  Turns follow ``turn``, nulls first; equal ones follow role and
    text, and repeated rows stay.  Null roles and texts are empty.  The spans
    count characters (code points) from 0, the end not included.  Turns are
    sorted by Spark and read as a stream, so a task holds one conversation.
    """
    compile_template(template)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = itertools.groupby(_ordered_turns(batches), operator.itemgetter("conv_id"))
        rows = ((conv_id, *render_conversation(template, messages)) for conv_id, messages in conversations)
        while some := list(itertools.islice(rows, 200)):
            ids, texts, spans = zip(*some, strict=True)
            pairs = [[{"start": a, "end": b} for a, b in found] for found in spans]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(texts, pa.string()), pa.array(pairs, kind)],
                ["conv_id", "formatted", "loss_spans"],
            )

    return (
        turns.select(F.col("conv_id").cast("long"), "turn", F.col("role").cast("string"), F.col("text").cast("string"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(run, "conv_id long, formatted string, loss_spans array<struct<start:long,end:long>>")
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations, as counts and digests.

    ``turns_sha256`` is over role, line end, text, line end of each turn;
    ``loss_sha256`` over all text under the loss mask.  Both are unescaped.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, text, spans in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                turns = list(parse_conversation(text))
                learned = "".join(unescape(text[span["start"] : span["end"]]) for span in spans)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                rows.append({
                    "conv_id": conv_id, "n_turns": len(turns),
                    "turns_sha256": hashlib.sha256(said.encode()).hexdigest(), "loss_chars": len(learned),
                    "loss_sha256": hashlib.sha256(learned.encode()).hexdigest(), "formatted_chars": len(text),
                })
            yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(),
             "loss_sha256": pa.string(), "formatted_chars": pa.int64()}
    schema = pa.schema(list(kinds.items()))
    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        run,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
