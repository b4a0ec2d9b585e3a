"""Chat template compiler: constant-folds the AST and compiles each remaining node to a closure.

Templates are sandboxed by construction. Names are resolved at compile time against the given
constants and a fixed set of per-turn variables, and all values are strings, integers or booleans.
Templates cannot access Python objects, no source is evaluated, and the only loop is over the
messages. Types are also checked at compile time, so a template that compiles can render any turn.
"""

import operator
import re
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import product
from typing import NamedTuple

from rollbook.llm.template_syntax import Node, TemplateError, parse


class Turn(NamedTuple):
    """A message at zero-based index ``place`` in a conversation of ``length`` turns."""

    role: str
    content: str
    place: int
    length: int


class RenderBuffer:
    """Accumulates rendered text and the [start, end) code point spans of generation blocks."""

    def __init__(self):
        self.pieces: list[str] = []
        self.size = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.size += len(text)


Closure = Callable[[Turn | None, RenderBuffer], object]

_FUNCTIONS = {
    "or": lambda a, b: a or b,
    "and": lambda a, b: a and b,
    "not": operator.not_,
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda substring, text: substring in text,
    "not in": lambda substring, text: substring not in text,
    "+": operator.add,
    "-": operator.sub,
    "~": lambda a, b: f"{a}{b}",
    # Require integers: Python's % formats strings, which could be abused to exhaust memory.
    "%": lambda a, b: operator.index(a) % b if operator.index(b) else operator.index(a),
    "|trim": str.strip,
    "|upper": str.upper,
    "|lower": str.lower,
    "|capitalize": str.capitalize,
    "|length": len,
}
_LOOP_VARIABLES: dict[str, Closure] = {
    "loop.index0": lambda turn, _: turn.place,
    "loop.index": lambda turn, _: turn.place + 1,
    "loop.first": lambda turn, _: turn.place == 0,
    "loop.last": lambda turn, _: turn.place == turn.length - 1,
    "loop.length": lambda turn, _: turn.length,
}
_TYPE_SAMPLES = {str: "a", int: 1, bool: True}
# Maximum AST nodes per inlined variable, to prevent exponential growth from repeated doubling.
_MAX_NODES = 2_000
_ESCAPE_PATTERN = re.compile(r"\\(\d+);")


def make_escaper(control_strings: Sequence[str]) -> Callable[[str], str]:
    r"""Return a function that escapes control strings, and their prefixes at the end of a text.

    Backslashes and the first character of each match become code points: ``<`` becomes ``\60;``.
    """
    patterns = [re.escape(control) for control in control_strings]
    patterns += [
        re.escape(c[:n]) + r"\Z" for c in control_strings for n in range(1, len(c))
    ]
    regex = re.compile("(?=" + "|".join([r"\\", *patterns]) + ").", re.DOTALL)
    first_chars = {"\\", *(control[0] for control in control_strings)}
    replace = partial(regex.sub, lambda match: f"\\{ord(match[0])};")
    return lambda text: (
        replace(text) if any(char in text for char in first_chars) else text
    )


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1])), text)


class ChatTemplate:
    """A compiled chat template with exactly one top-level loop over ``messages``.

    The loop body can read the message's ``role`` and ``content``, plus ``loop.index0``, ``index``,
    ``first``, ``last`` and ``length``. The ``escape`` filter reversibly escapes
    ``control_strings``. ``constants``, such as ``add_generation_prompt``, are folded at compile
    time, eliminating dead branches. Variables set in the loop are scoped to the current turn.
    ``and`` and ``or`` short-circuit, and ``n % 0`` evaluates to ``n``. Unknown names and operations
    that could receive the wrong type raise ``TemplateError``.
    """

    def __init__(
        self,
        source: str,
        control_strings: Sequence[str] = (),
        **constants: str | int | bool,
    ):
        if not all(type(value) in (str, int, bool) for value in constants.values()):
            raise TemplateError("constants must be text, whole numbers or truth values")
        functions = {**_FUNCTIONS, "|escape": make_escaper(control_strings)}
        self.tree = fold_constants(
            _inline_variables(parse(source), {}), constants, functions
        )
        statements = self.tree.children
        loop_indices = [i for i, node in enumerate(statements) if node.kind == "loop"]
        if len(loop_indices) != 1:
            raise TemplateError(
                "a template needs exactly one loop over messages at its top level"
            )
        loop = statements[loop_indices[0]]
        getters = _LOOP_VARIABLES | {
            f"{loop.value}.role": lambda turn, _: turn.role,
            f"{loop.value}.content": lambda turn, _: turn.content,
        }
        _infer_types(self.tree, getters, functions)
        self._turn = _compile_node(loop.children[0], getters, functions)
        self._opening, self._closing = (
            _compile_node(Node("sequence", children=section), {}, functions)
            for section in (
                statements[: loop_indices[0]],
                statements[loop_indices[0] + 1 :],
            )
        )

    def render(self, turns: Sequence[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """Return the text and generation spans for a conversation or a contiguous slice of it."""
        out = RenderBuffer()
        for turn in turns:
            if turn.place == 0:
                self._opening(None, out)
            self._turn(turn, out)
            if turn.place == turn.length - 1:
                self._closing(None, out)
        return "".join(out.pieces), out.spans


def fold_constants(
    node: Node, constants: Mapping[str, object], functions: Mapping[str, Callable]
) -> Node:
    """Evaluate constant expressions, drop dead branches and merge adjacent text nodes."""
    if node.kind == "name" and node.value in constants:
        return Node("constant", constants[node.value])
    children = tuple(
        fold_constants(child, constants, functions) for child in node.children
    )
    constant_args = [child.value for child in children if child.kind == "constant"]
    if node.kind == "apply" and node.value not in functions:
        raise TemplateError(
            f"there is no filter or operator {node.value.lstrip('|')!r}"
        )
    if node.kind == "apply" and len(constant_args) == len(children):
        try:
            return Node("constant", functions[node.value](*constant_args))
        except TypeError as error:
            raise TemplateError(
                f"{node.value!r} doesn't apply to {constant_args}"
            ) from error
    if node.kind == "choice" and children[0].kind == "constant":
        return children[1] if children[0].value else children[2]
    if node.kind == "output" and constant_args:
        return Node("text", str(constant_args[0]))
    if node.kind == "sequence":
        merged = []
        for child in (
            c for n in children for c in (n.children if n.kind == "sequence" else [n])
        ):
            if child.kind == "text" and merged and merged[-1].kind == "text":
                merged[-1] = Node("text", merged[-1].value + child.value)
            elif child != Node("text", ""):
                merged.append(child)
        children = tuple(merged)
    return Node(node.kind, node.value, children)


def _inline_variables(node: Node, bound: dict[str, Node]) -> Node:
    """Replace each variable with its currently bound expression, updating ``bound`` in place."""
    if node.kind == "name":
        return bound.get(node.value, node)
    if node.kind == "choice":
        test = _inline_variables(node.children[0], bound)
        scopes = (dict(bound), dict(bound))
        branches = tuple(map(_inline_variables, node.children[1:], scopes))
        for name in scopes[0].keys() | scopes[1].keys():
            body, orelse = (scope.get(name, Node("name", name)) for scope in scopes)
            if body is not orelse:
                bound[name] = _check_expression_size(
                    Node("choice", children=(test, body, orelse))
                )
        return Node("choice", children=(test, *branches))
    scope = dict(bound) if node.kind == "loop" else bound
    children = tuple(_inline_variables(child, scope) for child in node.children)
    if node.kind == "set":
        bound[node.value] = _check_expression_size(children[0])
        return Node("sequence")
    return Node(node.kind, node.value, children)


def _check_expression_size(expression: Node) -> Node:
    nodes = [expression]
    for node in nodes:
        nodes += node.children
        if len(nodes) > _MAX_NODES:
            raise TemplateError("a variable stands for too large an expression")
    return expression


def _infer_types(
    node: Node, getters: Mapping[str, Closure], functions: Mapping[str, Callable]
) -> set[type]:
    """Infer an expression's possible types by evaluating each operation on sample values."""
    arg_types = [_infer_types(child, getters, functions) for child in node.children]
    match node.kind:
        case "constant":
            return {type(node.value)}
        case "name" if node.value in getters:
            return {type(getters[node.value](Turn("", "", 0, 1), RenderBuffer()))}
        case "choice":
            return arg_types[1] | arg_types[2]
        case "apply" if node.value in ("and", "or"):
            return arg_types[0] | arg_types[1]
        case "apply":
            func = functions[node.value]
            try:
                return {
                    type(func(*map(_TYPE_SAMPLES.get, types)))
                    for types in product(*arg_types)
                }
            except TypeError as error:
                raise TemplateError(
                    f"{node.value!r} could meet the wrong type: {error}"
                ) from error
    return set()


def _compile_node(
    node: Node, getters: Mapping[str, Closure], functions: Mapping[str, Callable]
) -> Closure:
    value = node.value
    closures = [_compile_node(c, getters, functions) for c in node.children]

    def render_sequence(turn: Turn | None, out: RenderBuffer) -> None:
        for closure in closures:
            closure(turn, out)

    def render_generation(turn: Turn | None, out: RenderBuffer) -> None:
        start, n_prior_spans = out.size, len(out.spans)
        render_sequence(turn, out)
        out.spans[n_prior_spans:] = [(start, out.size)]

    match node.kind, closures:
        case "constant", _:
            return lambda turn, out: value
        case "name", _ if value in getters:
            return getters[value]
        case "apply", [operand]:
            func = functions[value]
            return lambda turn, out: func(operand(turn, out))
        case "apply", [left, right] if value == "and":
            return lambda turn, out: left(turn, out) and right(turn, out)
        case "apply", [left, right] if value == "or":
            return lambda turn, out: left(turn, out) or right(turn, out)
        case "apply", [left, right]:
            func = functions[value]
            return lambda turn, out: func(left(turn, out), right(turn, out))
        case "choice", [test, body, orelse]:
            return lambda turn, out: (body if test(turn, out) else orelse)(turn, out)
        case "text", _:
            return lambda turn, out: out.write(value)
        case "output", [expression]:
            return lambda turn, out: out.write(str(expression(turn, out)))
        case "sequence", _:
            return render_sequence
        case "generation", _:
            return render_generation
    raise TemplateError(f"the {node.kind} {value!r} is not available here")
