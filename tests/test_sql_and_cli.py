"""Tests for the user-facing entry points: SQL sessions and the CLI."""

import gzip
import uuid

import pytest
from pyspark.errors import AnalysisException

from hourmill.cli import main
from hourmill.plans.sql import SqlSession
from hourmill.sources.tables import Table
from tests.support import data_dir, event, facts, collect_values

# A synthetic login that simulates a SQL injection attempt.
SQL_INJECTION_PAYLOAD = "x' OR '1'='1"


@pytest.fixture
def session(spark):
    return SqlSession(
        spark,
        {"events": facts(spark, [event(), event(user_login=SQL_INJECTION_PAYLOAD)])},
    )


def test_parameter_binding_prevents_sql_injection(session):
    named_df = session.execute(
        "SELECT * FROM IDENTIFIER(:t) WHERE user_login = :login",
        {"t": "events", "login": SQL_INJECTION_PAYLOAD},
    )
    positional_df = session.execute(
        "SELECT * FROM IDENTIFIER(?) WHERE user_login = ?",
        ("events", SQL_INJECTION_PAYLOAD),
    )
    assert (
        collect_values(named_df, "user_login")
        == collect_values(positional_df, "user_login")
        == [SQL_INJECTION_PAYLOAD]
    )


def test_errors_propagate_to_caller(session):
    with pytest.raises(AnalysisException, match="no_such_column"):
        session.execute_all(["SELECT 1", "SELECT no_such_column FROM events"])


def test_save_as_can_overwrite_its_source_table(session):
    session.save_as("tally", "SELECT count(*) AS n FROM events")
    session.save_as("tally", "SELECT n * ? AS n FROM tally", [10])
    assert collect_values(
        session.execute("BEGIN SELECT 1; SELECT n FROM tally; END"), "n"
    ) == [20]


def test_session_opens_on_empty_warehouse(warehouse):
    assert SqlSession.over(warehouse).execute("SELECT * FROM raw_lines").isEmpty()


def test_named_queries_can_be_listed_and_run(spark, capsys):
    assert main(["list"]) == 0
    assert "daily_event_summary: Total, public and private" in capsys.readouterr().out
    assert main(["query", "daily_event_summary", data_dir("sf0.001")]) == 0
    assert "total_private_events" in capsys.readouterr().out
