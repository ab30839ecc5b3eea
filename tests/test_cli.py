"""The command line lists the analyses and runs one over a data folder."""

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from conftest import sf_dir
from spreadlens.__main__ import main


def test_list_names_every_analysis(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert {"user_polarity", "merged_communities", "analysis_run_all", "stream_user_polarity"} <= set(names)


def test_query_prints_its_result(spark, capsys):
    assert main(["--log-level", "WARN", "query", "polarity_summary", "--data", sf_dir("sf0.001")]) == 0
    out = capsys.readouterr().out
    assert "polarized" in out and "strong_sources" in out


@pytest.mark.parametrize("name, totals", [("vocabulary_report", "distinct values: kind hashtag, count "),
                                          ("polarity_report", "accounts: tier likely_sources, total "),
                                          ("source_counts_report", "users per source: type_page satire, users ")])
def test_reports_print_their_totals(spark, capsys, name, totals):
    assert main(["query", name, "--data", sf_dir("sf0.001")]) == 0
    assert totals in capsys.readouterr().out


def test_saved_results_are_only_replaced_on_request(spark, capsys):
    saved = os.path.join(tempfile.mkdtemp(prefix="run-cli-", dir="/tmp"), "summary")
    query = ["query", "polarity_summary", "--data", sf_dir("sf0.001"), "--save", saved]
    assert main(query) == 0
    with pytest.raises(AnalysisException):
        main(query)
    assert main([*query, "--overwrite"]) == 0 and spark.read.parquet(saved).count() == 3


def test_run_reads_posts_by_connector_options(spark, capsys):
    folder = tempfile.mkdtemp(prefix="run-cli-", dir="/tmp")
    posts = os.path.join(sf_dir("sf0.001"), "tweets.parquet")
    assert main(["run", "--format", "parquet", "--option", f"path={posts}", "--out", folder, "--outputs", "polarity"]) == 0
    assert "tables/polarity: " in capsys.readouterr().out
