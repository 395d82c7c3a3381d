"""Compile chat templates to Python closures, with constant folding."""

import operator
from collections.abc import Callable

from tablewright.llm.template_syntax import (
    Block,
    Conditional,
    Constant,
    Field,
    Generation,
    Node,
    Operation,
    TemplateError,
    parse,
)


def _as_text(value: object) -> str:
    return "" if value is None else str(value)


OPERATIONS = {
    "or": lambda a, b: a or b,
    "and": lambda a, b: a and b,
    "not": operator.not_,
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, container: item in container,
    "+": operator.add,
    "-": operator.sub,
    "~": lambda a, b: _as_text(a) + _as_text(b),
    # Restrict % to integers, since string formatting would allow unbounded padding.
    "%": lambda a, b: operator.index(a) % operator.index(b),
    "capitalize": str.capitalize,
    "length": len,
    "lower": str.lower,
    "trim": str.strip,
    "upper": str.upper,
}


class RenderOutput:
    """Buffer for rendered text and the code point ``spans`` written by generation blocks."""

    def __init__(self):
        self.parts: list[str] = []
        self.spans: list[tuple[int, int]] = []
        self.length = 0

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)

    def mark_from(self, start: int) -> None:
        """Mark the text from ``start`` onward as generated, replacing any nested spans."""
        self.spans = [span for span in self.spans if span[0] < start]
        if start < self.length:
            self.spans.append((start, self.length))


Writer = Callable[[dict, RenderOutput], None]
TurnRenderer = Callable[[str, str, int, bool], tuple[str, list[tuple[int, int]]]]


def compile_template(source: str, **constants: object) -> TurnRenderer:
    """Compile ``source`` into ``render(role, content, position, is_last) -> (text, spans)``.

    A conversation is the concatenation of its rendered turns. The first turn includes the text
    before the loop and the last includes the text after it. Turns are independent, so they can be
    rendered in any partition.
    """
    prefix, body, suffix = parse(source, constants)
    empty = Constant("")
    turn_nodes = (
        Conditional(Field("first"), prefix, empty),
        body,
        Conditional(Field("last"), suffix, empty),
    )
    write = _compile_writer(fold(Block(turn_nodes)))

    def render(role: str, content: str, position: int, is_last: bool):
        fields = {
            "role": role,
            "content": content,
            "index0": position,
            "index": position + 1,
        }
        output = RenderOutput()
        write(fields | {"first": position == 0, "last": is_last}, output)
        return "".join(output.parts), output.spans

    return render


def fold(node: Node) -> Node:
    """Fold constant expressions, eliminate dead branches and merge adjacent text."""
    match node:
        case Operation(name, operands):
            return _fold_operation(name, tuple(map(fold, operands)))
        case Conditional(condition, then, otherwise):
            condition = fold(condition)
            if isinstance(condition, Constant):
                return fold(then if condition.value else otherwise)
            then, otherwise = fold(then), fold(otherwise)
            return (
                then
                if then == otherwise == Constant("")
                else Conditional(condition, then, otherwise)
            )
        case Generation(body):
            return Generation(fold(body))
        case Block(parts):
            return _fold_block([fold(part) for part in parts])
    return node


def _fold_operation(name: str, operands: tuple[Node, ...]) -> Node:
    if name in ("and", "or") and isinstance(operands[0], Constant):
        short_circuits = bool(operands[0].value) == (name == "or")
        return operands[0] if short_circuits else operands[1]
    if not all(isinstance(operand, Constant) for operand in operands):
        return Operation(name, operands)
    try:
        return Constant(OPERATIONS[name](*[operand.value for operand in operands]))
    except (TypeError, ZeroDivisionError) as error:
        raise TemplateError(f"cannot apply {name!r}: {error}") from error


def _fold_block(parts: list[Node]) -> Node:
    merged, text = [], ""
    for part in parts:
        for node in part.parts if isinstance(part, Block) else [part]:
            if isinstance(node, Constant):
                text += _as_text(node.value)
            else:
                merged += [Constant(text), node] if text else [node]
                text = ""
    if not merged:
        return Constant(text)
    return Block((*merged, Constant(text)) if text else tuple(merged))


def _compile_expression(node: Node) -> Callable[[dict], object]:
    match node:
        case Constant(value):
            return lambda fields: value
        case Field(name):
            return operator.itemgetter(name)
        case Operation(name, operands):
            operator_fn = OPERATIONS[name]
            operand_fns = [_compile_expression(operand) for operand in operands]
            return lambda fields: operator_fn(
                *[operand_fn(fields) for operand_fn in operand_fns]
            )
        case Conditional(condition, then, otherwise):
            predicate, then_fn, else_fn = map(
                _compile_expression, (condition, then, otherwise)
            )
            return lambda fields: (
                then_fn(fields) if predicate(fields) else else_fn(fields)
            )
    raise TemplateError(f"{node} is not an expression")


def _compile_writer(node: Node) -> Writer:
    match node:
        case Block(parts):
            writers = [_compile_writer(part) for part in parts]

            def write_block(fields: dict, output: RenderOutput) -> None:
                for write in writers:
                    write(fields, output)

            return write_block
        case Generation(body):
            write_body = _compile_writer(body)

            def write_generation(fields: dict, output: RenderOutput) -> None:
                start = output.length
                write_body(fields, output)
                output.mark_from(start)

            return write_generation
        case Conditional(condition, then, otherwise):
            predicate = _compile_expression(condition)
            then_fn = _compile_writer(then)
            else_fn = _compile_writer(otherwise)
            return lambda fields, output: (then_fn if predicate(fields) else else_fn)(
                fields, output
            )
    evaluate = _compile_expression(node)
    return lambda fields, output: output.write(_as_text(evaluate(fields)))
