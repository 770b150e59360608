"""Run the batch commands on compressed dumps of a 15-page golden corpus and check against hand-computed results."""

import json
from pathlib import Path

import pytest

from sectionminer.plans import end_to_end
from tests.corpus import (
    make_entity_line,
    make_page_text,
    page_xml,
    write_entity_dump,
    write_page_dump,
)
from tests.helpers import (
    assert_same_rows,
    create_df,
    collect_rows,
    run_cli,
    read_output_lines,
)

ARTICLES = {
    "enwiki": {
        "Belgium": ["History", "Geography", "References"],
        "Rome": ["History", "History", "Other"],
        "Gift": ["Etymology", "See also"],
        "Poison": ["History", "Effects"],
        "Stub": [],
        "Solo": ["History"],
        "Misc": ["Other"],
    },
    "itwiki": {
        "Belgio": ["Storia", "Geografia", "Note"],
        "Roma": ["Storia"],
        "Dono": ["Note"],
        "Varie": ["Storia"],
    },
    "dewiki": {
        "Belgien": ["Geschichte", "Weblinks"],
        "Gift": ["Geschichte", "Maßnahmen"],
    },
}
ENTITIES = {
    "Q1": {"enwiki": "Belgium", "itwiki": "Belgio", "dewiki": "Belgien"},
    "Q2": {"enwiki": "Rome", "itwiki": "Roma"},
    "Q3": {"enwiki": "Gift", "itwiki": "Dono"},
    "Q4": {"enwiki": "Poison", "dewiki": "Gift"},
    "Q5": {"enwiki": "Solo", "jawiki": "Solo"},
    "Q6": {"enwiki": "Misc", "itwiki": "Varie"},
}
EXPECTED_BASKETS = {
    "Q1": [
        "dewiki:GESCHICHTE",
        "enwiki:GEOGRAPHY",
        "enwiki:HISTORY",
        "itwiki:GEOGRAFIA",
        "itwiki:STORIA",
    ],
    "Q2": ["enwiki:HISTORY", "enwiki:HISTORY", "enwiki:OTHER", "itwiki:STORIA"],
    "Q4": [
        "dewiki:GESCHICHTE",
        "dewiki:MASSNAHMEN",
        "enwiki:EFFECTS",
        "enwiki:HISTORY",
    ],
    "Q6": ["enwiki:OTHER", "itwiki:STORIA"],
}
EXPECTED_MATCH_LINES = {
    "pair=enwiki-itwiki": [
        "enwiki:HISTORY\titwiki:STORIA\t2",
        "enwiki:GEOGRAPHY\titwiki:GEOGRAFIA\t1",
        "enwiki:GEOGRAPHY\titwiki:STORIA\t1",
        "enwiki:HISTORY\titwiki:GEOGRAFIA\t1",
    ],
    "pair=enwiki-dewiki": [
        "enwiki:HISTORY\tdewiki:GESCHICHTE\t2",
        "enwiki:EFFECTS\tdewiki:GESCHICHTE\t1",
        "enwiki:EFFECTS\tdewiki:MASSNAHMEN\t1",
        "enwiki:GEOGRAPHY\tdewiki:GESCHICHTE\t1",
        "enwiki:HISTORY\tdewiki:MASSNAHMEN\t1",
    ],
    "pair=itwiki-dewiki": [
        "itwiki:GEOGRAFIA\tdewiki:GESCHICHTE\t1",
        "itwiki:STORIA\tdewiki:GESCHICHTE\t1",
    ],
}
EXPECTED_RULES = [
    (["dewiki:GESCHICHTE"], ["enwiki:HISTORY"], 1.0),
    (["enwiki:OTHER"], ["itwiki:STORIA"], 1.0),
    (["enwiki:HISTORY"], ["itwiki:STORIA"], 2 / 3),
    (["itwiki:STORIA"], ["enwiki:HISTORY"], 2 / 3),
    (["enwiki:HISTORY"], ["dewiki:GESCHICHTE"], 2 / 3),
    (["itwiki:STORIA"], ["enwiki:OTHER"], 2 / 3),
]
THRESHOLD_OPTIONS = "--min-support 0.5 --min-confidence 0.5 --min-baskets 1"


def format_dump_options(dumps: end_to_end.DumpPaths) -> str:
    return "--pages " + " ".join(f"{site}={path}" for site, path in dumps.pages.items())


def read_json_rows(directory: Path | str) -> list[tuple]:
    return [tuple(json.loads(line).values()) for line in read_output_lines(directory)]


def read_pair_lines(directory: Path | str) -> dict[str, list[str]]:
    return {
        pair_dir.name: read_output_lines(pair_dir)
        for pair_dir in Path(directory).glob("pair=*")
    }


def list_step_attempts(output: str, step: str) -> list[Path]:
    return sorted(Path(output, step).iterdir())


@pytest.fixture(scope="module")
def dumps(spark, tmp_path_factory) -> end_to_end.DumpPaths:
    dump_dir = tmp_path_factory.mktemp("dumps")
    page_text = make_page_text(["History"])
    non_articles = [
        page_xml(50, "Belgique", page_text, redirect="Belgium"),
        page_xml(51, "Talk:Rome", page_text, ns=1),
    ]
    page_dump_paths = {}
    for site, articles in ARTICLES.items():
        records = [
            page_xml(page_id, title, make_page_text(articles[title]))
            for page_id, title in enumerate(articles)
        ]
        page_dump_paths[site] = write_page_dump(
            dump_dir / f"{site}.xml.bz2", records + non_articles * (site == "enwiki")
        )
    lines = [make_entity_line(*entity) for entity in ENTITIES.items()]
    return end_to_end.DumpPaths(
        page_dump_paths, write_entity_dump(dump_dir / "entities.json.bz2", lines)
    )


@pytest.fixture(scope="module")
def stored(dumps, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("stored")
    run_cli(
        f"import-articles {format_dump_options(dumps)} --output {output_dir}/articles"
    )
    run_cli(f"import-links --entities {dumps.entities} --output {output_dir}/links")
    run_cli(
        f"merge-languages --articles {output_dir}/articles --output {output_dir}/sections"
    )
    run_cli(
        f"multilingual-baskets --sections {output_dir}/sections --links {output_dir}/links --output {output_dir}/baskets"
    )
    return output_dir


def test_preparation_steps(spark, stored):
    counts = {
        name: spark.read.parquet(f"{stored}/{name}").count()
        for name in ("articles", "links", "sections")
    }
    assert counts == {"articles": 13, "links": 5, "sections": 12}
    assert sorted(read_output_lines(stored / "baskets")) == sorted(
        map("\t".join, EXPECTED_BASKETS.values())
    )


def test_alignment(stored, output):
    run_cli(
        f"align-sections --sections {stored}/sections --links {stored}/links --output {output}"
    )
    assert read_pair_lines(output) == EXPECTED_MATCH_LINES


def test_alignment_with_same_language_pairs(stored, output):
    run_cli(
        f"align-sections --sections {stored}/sections --links {stored}/links --output {output} --same-language"
    )
    added_lines = {
        pair: set(lines) - set(EXPECTED_MATCH_LINES[pair])
        for pair, lines in read_pair_lines(output).items()
    }
    assert [len(added_lines[pair]) for pair in EXPECTED_MATCH_LINES] == [2, 3, 1]
    assert added_lines["pair=itwiki-dewiki"] == {"itwiki:GEOGRAFIA\titwiki:STORIA\t1"}


def test_rules_and_ranked_pairs(stored, output):
    run_cli(
        f"multilingual-rules --baskets {stored}/baskets --output {output} {THRESHOLD_OPTIONS}"
    )
    assert_same_rows(read_json_rows(f"{output}/rules"), EXPECTED_RULES)
    assert sorted(freq for _, freq in read_json_rows(f"{output}/itemsets")) == [
        2,
        2,
        2,
        2,
        2,
        3,
        3,
    ]

    run_cli(
        f"cross-language-pairs --itemsets {output}/itemsets --output {output}/pairs"
    )
    assert read_output_lines(f"{output}/pairs") == [
        "dewiki:GESCHICHTE\tenwiki:HISTORY\t2",
        "enwiki:HISTORY\titwiki:STORIA\t2",
        "enwiki:OTHER\titwiki:STORIA\t2",
    ]


def test_statistics_and_pruning(spark, stored, output):
    run_cli(f"section-stats --baskets {stored}/baskets --output {output}/stats")
    assert collect_rows(spark.read.parquet(f"{output}/stats"))[:5] == [
        ("enwiki:HISTORY", 4, 1),
        ("itwiki:STORIA", 3, 2),
        ("dewiki:GESCHICHTE", 2, 3),
        ("enwiki:OTHER", 2, 3),
        ("dewiki:MASSNAHMEN", 1, 5),
    ]
    run_cli(
        f"prune-baskets --baskets {stored}/baskets --output {output}/pruned --more-than 2"
    )
    assert sorted(read_output_lines(f"{output}/pruned")) == [
        "enwiki:HISTORY\tenwiki:HISTORY\titwiki:STORIA",
        "enwiki:HISTORY\titwiki:STORIA",
    ]


def test_single_language_commands(spark, output):
    raw_sections = [
        ("Life\t[[life]]\t''Works''\tReferences",),
        ("LIFE\t1999\tworks",),
        ("See also",),
        (None,),
    ]
    create_df(spark, raw_sections, "sections string").write.parquet(f"{output}/typed")
    run_cli(
        f"single-language-baskets --last-revisions {output}/typed --output {output}/baskets"
    )
    assert sorted(read_output_lines(f"{output}/baskets")) == [
        "",
        "",
        "LIFE\tWORKS",
        "LIFE\tWORKS",
    ]
    run_cli(
        f"single-language-rules --baskets {output}/baskets --output {output} {THRESHOLD_OPTIONS}"
    )
    assert_same_rows(
        read_json_rows(f"{output}/rules"),
        [(["LIFE"], ["WORKS"], 1.0), (["WORKS"], ["LIFE"], 1.0)],
    )


def test_query_command_writes_result_and_output_files(spark, odd_data, output):
    run_cli(f"query --name entity_dump_report --data-dir {odd_data} --output {output}")
    assert spark.read.parquet(f"{output}/result").count() == 6
    assert spark.read.parquet(f"{output}/files").count() == 2


def test_end_to_end_jobs_share_steps_and_rerun_only_those_affected_by_config_change(
    dumps, output
):
    options = (
        f"{format_dump_options(dumps)} --entities {dumps.entities} --output {output}"
    )
    run_cli(f"dumps-to-baskets {options}")
    run_cli(f"dumps-to-alignment {options}")
    run_cli(f"dumps-to-rules {options} {THRESHOLD_OPTIONS}")
    assert (
        read_pair_lines(*list_step_attempts(output, "match_lines"))
        == EXPECTED_MATCH_LINES
    )
    assert_same_rows(
        read_json_rows(*list_step_attempts(output, "rules")), EXPECTED_RULES
    )

    run_cli(f"dumps-to-rules {options} {THRESHOLD_OPTIONS} --min-confidence 0.9")
    assert sorted(
        len(read_json_rows(attempt)) for attempt in list_step_attempts(output, "rules")
    ) == [2, 6]
    assert {
        len(list_step_attempts(output, step))
        for step in ("articles", "links", "sections", "baskets", "itemsets")
    } == {1}


def test_resumed_job_skips_completed_steps_and_reruns_interrupted_step(
    spark, dumps, output, monkeypatch
):
    def fail_during_write(_spark, _tables, path):
        Path(path).mkdir(parents=True)
        # Simulate a truncated Parquet file left by an interrupted write.
        Path(path, "part-00000.parquet").write_bytes(b"PAR1")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "merge_languages", fail_during_write)
        end_to_end.dumps_to_baskets(spark, dumps, output)

    for completed_step in ("import_articles", "import_links"):
        monkeypatch.setattr(
            end_to_end,
            completed_step,
            lambda *_: pytest.fail("A finished step ran again."),
        )
    assert_same_rows(
        end_to_end.dumps_to_baskets(spark, dumps, output), EXPECTED_BASKETS.items()
    )
    assert len(list_step_attempts(output, "sections")) == 2
    assert sorted(
        read_output_lines(*list_step_attempts(output, "basket_lines"))
    ) == sorted(map("\t".join, EXPECTED_BASKETS.values()))
