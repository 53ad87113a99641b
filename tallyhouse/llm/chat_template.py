"""Chat templates, and escaping to prevent control-string injection from message text."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field


def _default_roles() -> dict[str, tuple[str, str]]:
    return {
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a chat format. Each gets a reserved id after the last vocabulary id.

    A conversation starts with ``begin``. ``roles`` maps each role to its opening and closing
    delimiters. For unlisted roles, the three ``other_role`` delimiters wrap the role name and text.
    The loss covers the text of ``trained`` roles, plus the closing delimiter if ``learn_to_stop``.
    """

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(default_factory=_default_roles)
    other_role: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[END]")
    trained: tuple[str, ...] = ("assistant",)
    learn_to_stop: bool = False

    def __post_init__(self):
        openings = [
            self.begin,
            self.other_role[0],
            *(pair[0] for pair in self.roles.values()),
        ]
        closings = {*self.other_role[1:], *(pair[1] for pair in self.roles.values())}
        if len({*openings} - closings) < len(openings):
            raise ValueError("Each opening string must be used for nothing else.")

    @property
    def controls(self) -> list[str]:
        """The distinct control strings, ordered by token id."""
        role_delimiters = (string for pair in self.roles.values() for string in pair)
        return list(dict.fromkeys([self.begin, *role_delimiters, *self.other_role]))


class ControlStringEscaper:
    r"""Escapes control strings with a backslash after the first character: ``</s>`` -> ``<\/s>``.

    Already escaped control strings get one more backslash, so escaping is always reversible. Other
    backslashes are left unchanged.
    """

    def __init__(self, controls: Sequence[str]):
        heads = {control[:1] for control in controls}
        tails = [control[1:] for control in controls]
        if not all(tails) or "\\" in "".join(controls) or heads & set("".join(tails)):
            raise ValueError(
                "A control string needs a first character that occurs nowhere later."
            )

        def compile_pattern(escape_regex: str) -> re.Pattern:
            alternatives = (
                rf"{re.escape(c[0])}{escape_regex}(?=\\*{re.escape(c[1:])})"
                for c in controls
            )
            return re.compile("|".join(alternatives))

        self._plain = compile_pattern("")
        self._escaped = compile_pattern(r"\\")

    def escape(self, text: str) -> str:
        return self._plain.sub(lambda match: match[0] + "\\", text)

    def restore(self, text: str) -> str:
        return self._escaped.sub(lambda match: match[0][0], text)
