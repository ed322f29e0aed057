"""Extract the named parts of file paths according to a ``PathTemplate``, using built-in Spark functions."""

import re
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    lower,
    nullif,
    regexp_extract,
    replace,
    try_url_decode,
    when,
)

from tallyhall.functions.text import recode
from tallyhall.settings import PathTemplate

_TOKEN = re.compile(r"(\*\*/|\*|\{\w+\})")
# Negative lookahead that rejects a path segment starting with "." or "_" at this position.
_NOT_HIDDEN = r"(?!(?<![^/])[._])"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PathPattern:
    """A path template compiled to a regular expression.

    When a path can match in several ways, ``greedy`` selects greedy or lazy wildcard matching.
    The part named by ``unchecked`` bypasses its rule and accepts any text that is not a hidden name.
    """

    def __init__(
        self, template: PathTemplate, greedy: bool = True, unchecked: str | None = None
    ):
        self.template, self.groups = template, {}
        lazy_suffix = "" if greedy else "?"
        fragments = []
        group_index = 1
        wildcards = {
            "**/": f"(?:{_NOT_HIDDEN}[^/]+/)*{lazy_suffix}",
            "*": f"{_NOT_HIDDEN}[^/]*{lazy_suffix}",
        }
        for index, token in enumerate(_TOKEN.split(template.form)):
            if index % 2 == 0 or token in wildcards:
                fragments.append(wildcards.get(token) or re.escape(token))
                continue
            name = token[1:-1]
            if name in self.groups:
                raise ValueError(
                    f"The path form {template.form!r} names the part {name!r} twice."
                )
            rule = (
                f"{_NOT_HIDDEN}[^/]+?"
                if name == unchecked
                else template.rules.get(name, f"[^/]+{lazy_suffix}")
            )
            fragments.append(
                f"({rule if isinstance(rule, str) else '|'.join(map(re.escape, rule))})"
            )
            self.groups[name], group_index = (
                group_index,
                group_index + re.compile(fragments[-1]).groups,
            )
        self.regex = (
            rf"{'(?i)' if template.ignore_case else ''}\A{''.join(fragments)}\z"
        )

    def fits(self, path: Column) -> Column:
        """Check whether the full path matches. The literal prefix is tested separately to allow predicate pushdown."""
        prefix = (
            "" if self.template.ignore_case else _TOKEN.split(self.template.form)[0]
        )
        return path.startswith(prefix) & path.rlike(self.regex)

    def part(self, name: str, path: Column) -> Column:
        """Extract a part of a matching path, in the case its rule declares, or null if the template has no such part.

        In partition directories such as ``name={part}``, Spark's escape sequences and null marker are decoded.
        """
        if name not in self.groups:
            return lit(None).cast("string")
        text = regexp_extract(path, self.regex, self.groups[name])
        rule = self.template.rules.get(name, "")
        if self.template.ignore_case and not isinstance(rule, str):
            return recode(lower(text), {choice.lower(): choice for choice in rule})
        if f"={{{name}}}/" in self.template.form:
            unescaped = try_url_decode(replace(text, lit("+"), lit("%2B")))
            return nullif(coalesce(unescaped, text), lit(_NULL_PARTITION))
        return text


def diagnose_path_mismatch(
    template: PathTemplate, path: Column
) -> Iterator[tuple[str, Column]]:
    """For an unmatched path, yield each part's name and an error message that is null unless only that part is invalid."""
    for name in PathPattern(template).groups:
        relaxed_pattern = PathPattern(template, unchecked=name)
        text = regexp_extract(path, relaxed_pattern.regex, relaxed_pattern.groups[name])
        yield name, when(
            relaxed_pattern.fits(path),
            format_string(f"'%s' in its path is not a valid {name}", text),
        )
