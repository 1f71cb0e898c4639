"""Sandbox for running untrusted SQL with read access to the payments table only.

Spark's analyzer resolves statements in an isolated session with host-access functions
unregistered, and the analyzed plan is validated before execution. On a cluster, also give the job
read-only storage credentials.
"""

import json
import re
import uuid
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cardlens.functions.sql_text import REQUIRED_PREFIX

TABLE_NAME = "transactions"

_SESSION_CONFIG = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.runSQLOnFiles": "false",
    # Prevent statements from reading config values and environment variables, e.g. ``${env:NAME}``.
    "spark.sql.variable.substitute": "false",
}

# Built-in functions that call host code, can open a path or URL given in an option or document, or
# expose file, account or software metadata. The analyzer evaluates some constant expressions
# before the plan can be validated, so these functions must fail to resolve.
_HOST_FUNCTIONS = re.compile(
    r"(try_)?reflect|java_method|\w+_(xml|avro|protobuf)|xpath\w*|input_file_\w+|"
    r"(current_|session_)?user|current_(catalog|database|schema)|version"
)
_HOST_ACCESS_MESSAGE = (
    "a statement may not call code on the host, open its files or report on it"
)

# Leaf nodes whose rows are defined by the statement itself.
_INLINE_SOURCES = {
    "OneRowRelation",
    "LocalRelation",
    "ResolvedInlineTable",
    "CTERelationRef",
}
_SPARK_SQL_PACKAGE_PREFIX = "org.apache.spark.sql."
# Class name patterns for plan nodes and expressions that run external programs or user-defined
# code, or that expose the current user through a keyword rather than a function.
_HOST_CODE = re.compile(
    r"CallMethodViaReflection|TryReflect|ScriptTransformation|UD[AT]?F|ScalaAggregator|"
    r"SQL(Scalar|Table)?Function|ApplyFunctionExpression|V2Aggregator|CurrentUser"
)


class StatementRejectedError(ValueError):
    """Raised when a statement does anything other than query the payments table."""


class Sandbox:
    """An isolated session exposing ``payments`` as ``transactions``, without the caller's views or UDFs."""

    def __init__(self, payments: DataFrame):
        parent_session = payments.sparkSession
        self._session = parent_session.newSession()
        for key, value in {**parent_session.conf.getAll, **_SESSION_CONFIG}.items():
            if self._session.conf.isModifiable(key):
                self._session.conf.set(key, value)
        _unregister_host_functions(self._session)
        view_name = f"payments_{uuid.uuid4().hex}"
        payments.createGlobalTempView(view_name)
        try:
            global_temp_db = parent_session.conf.get("spark.sql.globalTempDatabase")
            self._session.table(f"{global_temp_db}.{view_name}").createTempView(
                TABLE_NAME
            )
        finally:
            parent_session.catalog.dropGlobalTempView(view_name)

    def select(self, statement: str) -> DataFrame:
        """Validate the statement and return its result as a lazy DataFrame.

        Raises :class:`StatementRejectedError` if it is disallowed, or a Spark error if it is not a
        single valid statement.
        """
        # Spark executes commands eagerly, and no command starts with this prefix.
        if not statement.upper().startswith(REQUIRED_PREFIX):
            raise StatementRejectedError(
                f"a statement must start with {REQUIRED_PREFIX}"
            )
        try:
            result_df = self._session.sql(statement)
        except AnalysisException as error:
            routine_name = (error.getMessageParameters() or {}).get("routineName", "")
            if _HOST_FUNCTIONS.fullmatch(
                routine_name.rpartition(".")[2].strip("`").lower()
            ):
                raise StatementRejectedError(
                    f"{_HOST_ACCESS_MESSAGE}, as {routine_name} can"
                ) from error
            raise
        for node in _walk_plan(result_df._jdf.queryExecution().analyzed()):
            _validate_plan_node(node)
        return result_df


def _unregister_host_functions(session: SparkSession) -> None:
    """Drop host-access functions from this session's own registry; other sessions are unaffected."""
    registry = session._jsparkSession.sessionState().functionRegistry()
    for name in filter(
        _HOST_FUNCTIONS.fullmatch, registry.listFunction().mkString(" ").split()
    ):
        registry.dropFunction(
            session._jvm.org.apache.spark.sql.catalyst.FunctionIdentifier(name)
        )


def _seq_to_list(sequence: JavaObject) -> list[JavaObject]:
    return [sequence.apply(index) for index in range(sequence.size())]


def _walk_plan(plan: JavaObject) -> Iterator[JavaObject]:
    """Yield every node in a plan and its subqueries, skipping the payments view's subtree."""
    is_view = plan.nodeName() == "View"
    if (
        is_view
        and plan.isTempView()
        and plan.desc().identifier().unquotedString() == TABLE_NAME
    ):
        return
    yield plan
    for child in _seq_to_list(plan.children()) + _seq_to_list(plan.subqueries()):
        yield from _walk_plan(child)


def _validate_plan_node(node: JavaObject) -> None:
    node_name = node.nodeName()
    if node_name == "View" or (
        node.children().isEmpty() and node_name not in _INLINE_SOURCES
    ):
        raise StatementRejectedError(f"a statement may read no table but {TABLE_NAME}")
    class_names = [node.getClass().getName()]
    for expression in _seq_to_list(node.expressions()):
        class_names += [
            expr_node["class"] for expr_node in json.loads(expression.toJSON())
        ]
    if any(
        _HOST_CODE.search(name) or not name.startswith(_SPARK_SQL_PACKAGE_PREFIX)
        for name in class_names
    ):
        raise StatementRejectedError(_HOST_ACCESS_MESSAGE)
