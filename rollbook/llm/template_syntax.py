"""Parser that builds an AST from chat templates written in a small subset of Jinja.

    {{ expression }}   {# comment #}   {% if a %} {% elif b %} {% else %} {% endif %}
    {% for message in messages %} {% endfor %}   {% generation %} {% endgeneration %}
    {% set name = expression %}

A ``-`` just inside a tag delimiter strips the whitespace outside it. Expressions support string and
integer literals, ``true``, ``false``, dotted names, ``value | filter``, ``+ - % ~``, comparisons,
``in``, ``not in``, ``and``, ``or``, ``not`` and ``a if test else b``. ``message['role']`` is
equivalent to ``message.role``. Function calls and other subscripts are not supported.
"""

import ast
import re
from collections import deque
from dataclasses import dataclass


class TemplateError(ValueError):
    """Raised when a template is malformed or uses a disallowed name or operation."""


@dataclass(frozen=True)
class Node:
    """An AST node.

    ``kind`` is constant, name, apply, choice, sequence, output, set, generation or loop.
    """

    kind: str
    value: object = None
    children: tuple["Node", ...] = ()


_STRING_LITERAL_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_TAG_PATTERN = re.compile(
    r"(?:\s*(?=\{[{%#]-))?"
    rf"(?:\{{\{{-?(?P<output>(?:{_STRING_LITERAL_PATTERN}|[^'\"])*?)-?\}}\}}"
    rf"|\{{%-?(?P<statement>(?:{_STRING_LITERAL_PATTERN}|[^'\"])*?)-?%\}}"
    r"|\{#.*?#\})"
    r"(?:(?<=-..)\s*)?",
    re.DOTALL,
)
_TOKEN_PATTERN = re.compile(rf"{_STRING_LITERAL_PATTERN}|[\w.]+|[=!<>]=|\S", re.DOTALL)
_COMPARISONS = ("==", "!=", "<", "<=", ">", ">=", "in", "not")
# Lowest to highest precedence; unary "not" binds between "and" and the comparisons.
_PRECEDENCE_LEVELS = (("or",), ("and",), _COMPARISONS, ("+", "-"), ("~",), ("%",))
_NOT_PRECEDENCE = 2


def parse(source: str) -> Node:
    """Parse a template into an AST whose root is a sequence of statements."""
    segments, offset = deque(), 0
    for tag in _TAG_PATTERN.finditer(source):
        segments.append(("text", source[offset : tag.start()]))
        if tag.lastgroup:
            segments.append(
                (tag.lastgroup, deque(_TOKEN_PATTERN.findall(tag[tag.lastgroup])))
            )
        offset = tag.end()
    segments += [("text", source[offset:]), ("statement", deque(["the end"]))]
    return _parse_sequence(segments, "the end")[0]


def _parse_sequence(segments: deque, *terminators: str) -> tuple[Node, str, deque]:
    """Parse up to a terminator; return the statements, the terminator and the rest of its tag."""
    statements = []
    while True:
        kind, content = segments.popleft()
        if kind == "text":
            if re.search(r"\{[{%#]", content):
                raise TemplateError(f"a tag is not closed in {content!r}")
            statements.append(Node("output", children=(Node("constant", content),)))
        elif kind == "output":
            statements.append(
                Node("output", children=(_parse_full_expression(content),))
            )
        elif (tag := _next_token(content)) in terminators:
            if tag != "elif":
                _expect_end(content)
            return Node("sequence", children=tuple(statements)), tag, content
        elif tag == "if":
            statements.append(_parse_branches(content, segments))
        elif tag == "for" and list(content)[1:] == ["in", "messages"]:
            statements.append(
                Node("loop", content[0], (_parse_sequence(segments, "endfor")[0],))
            )
        elif tag == "set" and list(content)[1:2] == ["="] and content[0].isidentifier():
            name, _ = content.popleft(), content.popleft()
            statements.append(Node(tag, name, (_parse_full_expression(content),)))
        elif tag == "generation" and not content:
            statements.append(
                Node(tag, children=(_parse_sequence(segments, "endgeneration")[0],))
            )
        else:
            raise TemplateError(
                f"found {' '.join([tag, *content])!r} before {terminators[-1]!r}"
            )


def _parse_branches(condition_tokens: deque, segments: deque) -> Node:
    condition = _parse_full_expression(condition_tokens)
    body, terminator, remaining_tokens = _parse_sequence(
        segments, "elif", "else", "endif"
    )
    if terminator == "elif":
        orelse = _parse_branches(remaining_tokens, segments)
    else:
        orelse = (
            _parse_sequence(segments, "endif")[0]
            if terminator == "else"
            else Node("sequence")
        )
    return Node("choice", children=(condition, body, orelse))


def _parse_full_expression(tokens: deque) -> Node:
    expression = _parse_expression(tokens)
    _expect_end(tokens)
    return expression


def _parse_expression(tokens: deque) -> Node:
    value = _parse_operation(tokens, 0)
    if not _accept(tokens, "if"):
        return value
    condition = _parse_operation(tokens, 0)
    orelse = (
        _parse_expression(tokens) if _accept(tokens, "else") else Node("constant", "")
    )
    return Node("choice", children=(condition, value, orelse))


def _parse_operation(tokens: deque, level: int) -> Node:
    if level == len(_PRECEDENCE_LEVELS):
        value = _parse_atom(tokens)
        while _accept(tokens, "|"):
            value = Node("apply", f"|{_next_token(tokens)}", (value,))
        return value
    if level == _NOT_PRECEDENCE and _accept(tokens, "not"):
        return Node("apply", "not", (_parse_operation(tokens, level),))
    value = _parse_operation(tokens, level + 1)
    while tokens and tokens[0] in _PRECEDENCE_LEVELS[level]:
        op = (
            f"not {_next_token(tokens)}" if _accept(tokens, "not") else tokens.popleft()
        )
        value = Node("apply", op, (value, _parse_operation(tokens, level + 1)))
    return value


def _parse_atom(tokens: deque) -> Node:
    token = _next_token(tokens)
    if token == "(":
        inner = _parse_expression(tokens)
        if not _accept(tokens, ")"):
            raise TemplateError("a parenthesis is not closed")
        return inner
    if re.fullmatch(_STRING_LITERAL_PATTERN, token, re.DOTALL):
        return Node("constant", _parse_string_literal(token))
    if token.isdecimal():
        return Node("constant", int(token))
    if token in ("true", "false"):
        return Node("constant", token == "true")
    if all(part.isidentifier() for part in token.split(".")):
        while _accept(tokens, "["):
            if (key := _parse_atom(tokens)).kind != "constant" or not _accept(
                tokens, "]"
            ):
                raise TemplateError(f"only a fixed name can follow {token}[")
            token = f"{token}.{key.value}"
        return Node("name", token)
    raise TemplateError(f"unexpected {token!r}")


def _parse_string_literal(literal: str) -> str:
    try:
        return ast.literal_eval(literal.replace("\n", r"\n")).encode().decode()
    except (SyntaxError, ValueError) as error:
        raise TemplateError(f"{literal} is not a valid text") from error


def _next_token(tokens: deque) -> str:
    if not tokens:
        raise TemplateError("a tag ends too early")
    return tokens.popleft()


def _accept(tokens: deque, expected: str) -> bool:
    return bool(tokens and tokens[0] == expected and tokens.popleft())


def _expect_end(tokens: deque) -> None:
    if tokens:
        raise TemplateError(f"unexpected {tokens[0]!r}")
