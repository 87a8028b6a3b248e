"""Resolve the branch of each order file and the default signers of each branch."""

from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoopflow.functions.sql import (
    with_sql_columns,
    with_sql_columns_once,
    let,
    literals,
    summarize,
)
from scoopflow.operators.balance import prepare_lookup
from scoopflow.plans.people import default_staff_by_branch, default_supplier
from scoopflow.workspace import run_concurrently

# Maximum number of file rules inlined in the query plan as literals; larger sets use a join.
MAX_INLINED_RULES = 1000


class FileRules:
    """Ordered rules that map a file name substring to a branch. The first match wins."""

    def __init__(self, rules: DataFrame):
        """``rules`` must have ``line_no``, a lowercase ``fragment`` and the target ``branch``."""
        self._rules = rules
        self._first_rules = rules.limit(MAX_INLINED_RULES + 1).collect()

    @classmethod
    def by_name(cls, name_lists: DataFrame) -> Self:
        """Build rules that resolve to the branch name as spelled in ``name_lists``."""
        return cls(
            _rules_from_name_lists(name_lists).withColumnRenamed("target", "branch")
        )

    @classmethod
    def by_id(cls, name_lists: DataFrame, branches: DataFrame) -> Self:
        """Build rules that resolve to the branch id, skipping rules for unknown branches."""
        valid_rules = _rules_from_name_lists(name_lists).join(
            branches, F.expr("lower(target) = lower(nombre)")
        )
        return cls(valid_rules.selectExpr("line_no", "fragment", "id_suc AS branch"))

    def assign(self, files: DataFrame, output_col: str) -> DataFrame:
        """Add the first matching rule's branch as ``output_col``. ``file_name`` must be unique."""
        if len(self._first_rules) > MAX_INLINED_RULES:
            return files.join(
                self._join(files).toDF("file_name", output_col), "file_name", "left"
            )
        sorted_rules = sorted(self._first_rules)
        fragments = f"array({literals(rule.fragment for rule in sorted_rules)})"
        branches = f"array({literals(str(rule.branch) for rule in sorted_rules)})"
        match_flags = let(
            "name",
            "lower(file_name)",
            f"transform({fragments}, f -> contains(name, f))",
        )
        first_match = f"get({branches}, INT(array_position({match_flags}, true)) - 1)"
        branch_type = dict(self._rules.dtypes)["branch"]
        return with_sql_columns_once(
            files, **{output_col: f"CAST({first_match} AS {branch_type})"}
        )

    def _join(self, files: DataFrame) -> DataFrame:
        """Find each file's first matching rule by joining file name n-grams to fragment prefixes."""
        ngram_size = summarize(self._rules, width="min(length(fragment))").first().width
        ngrams = f"transform(sequence(1, length(name)), i -> substring(name, i, {ngram_size}))"
        names = files.selectExpr("file_name", "lower(file_name) AS name")
        rules = prepare_lookup(
            with_sql_columns(self._rules, piece=f"left(fragment, {ngram_size})")
        )
        candidates = with_sql_columns(
            names, piece=f"explode(array_distinct({ngrams}))"
        ).join(rules, "piece")
        matches_by_file = candidates.where("contains(name, fragment)").groupBy(
            "file_name"
        )
        return summarize(matches_by_file, branch="min(struct(line_no, branch)).branch")


class BranchDirectory:
    """Branch lookups for the order loader (signers, file rules and names), built once."""

    def __init__(self, branches: DataFrame, people: DataFrame, name_lists: DataFrame):
        self.signers, self._rules = run_concurrently(
            branches.sparkSession,
            lambda: prepare_lookup(select_signers(branches, people)),
            lambda: FileRules.by_id(name_lists, branches),
        )
        names = branches.selectExpr(
            "id_suc", "explode(array(nombre, localidad)) AS known_as"
        )
        self._names = summarize(
            names.groupBy(F.lower("known_as").alias("known_as")), by_name="min(id_suc)"
        )

    def locate(self, files: DataFrame) -> DataFrame:
        """Add ``id_suc`` and the resolution ``method`` to files with a ``branch_text`` column.

        Precedence: a branch whose name or town matches ``branch_text``, then the file rules, then
        the first branch with its own manager and administrator, then any branch.
        """
        fallback = summarize(
            self.signers, best="min(struct(NOT staffed AS unstaffed, id_suc))"
        )
        with_rule_match = with_sql_columns_once(
            self._rules.assign(files, "by_rule"), known_as="lower(branch_text)"
        )
        with_name_match = with_rule_match.join(self._names, "known_as", "left")
        method_expr = """CASE
            WHEN by_name IS NOT NULL THEN 'name'
            WHEN by_rule IS NOT NULL THEN 'file_rule'
            WHEN NOT fallback.unstaffed THEN 'staffed'
            WHEN fallback.unstaffed THEN 'any'
            ELSE 'none'
        END"""
        return with_name_match.withColumn("fallback", fallback.scalar()).selectExpr(
            *files.columns,
            "coalesce(by_name, by_rule, fallback.id_suc) AS id_suc",
            f"{method_expr} AS method",
        )


def select_signers(branches: DataFrame, people: DataFrame) -> DataFrame:
    """Return each branch's issuer, approver, supplier and receiver for loader-created orders.

    ``employee_tier`` is 1 for a manager of the branch, 2 for another of its employees and 3 for an
    employee from outside the branch. Only tier 1 may issue an order.
    """
    staff = default_staff_by_branch(people)
    fallback_staff = summarize(
        staff, anyone="struct(min(employee) AS employee, min(admin) AS admin)"
    )
    branch_staff = branches.select("id_suc").join(staff, "id_suc", "left")
    tier_expr = """CASE
        WHEN manager IS NOT NULL THEN 1
        WHEN employee IS NOT NULL THEN 2
        WHEN anyone.employee IS NOT NULL THEN 3
    END"""
    fallbacks = {
        "anyone": fallback_staff.scalar(),
        "dni_proveedor": default_supplier(people),
    }
    return branch_staff.withColumns(fallbacks).selectExpr(
        "id_suc",
        "coalesce(manager, employee, anyone.employee) AS dni_empleado",
        f"{tier_expr} AS employee_tier",
        "coalesce(admin, anyone.admin) AS dni_admin",
        "dni_proveedor",
        "manager IS NOT NULL AND admin IS NOT NULL AS staffed",
        "employee AS dni_receptor",
    )


def _rules_from_name_lists(name_lists: DataFrame) -> DataFrame:
    is_valid_rule = (
        "list_name = 'file_rule' AND nombre IS NOT NULL AND target IS NOT NULL"
    )
    return name_lists.where(is_valid_rule).selectExpr(
        "line_no", "nombre AS fragment", "target"
    )
