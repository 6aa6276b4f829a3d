"""Test toxicity scoring of misspelled and quoted insults, and term learning from labels. All texts are synthetic."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfledger.llm import queries
from shelfledger.llm.fuzzy_lexicon import FuzzyLexicon
from shelfledger.llm.toxicity import (
    SEED_TERMS,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.helpers import (
    assert_same_rows,
    make_df,
    append_parquet_file,
    collect_records,
    stored_rows,
)
from tests.llm.odd_texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    generate_random_text,
)

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def score_texts(spark, texts: list[str], model: ToxicityModel) -> list[float]:
    return [
        score
        for _, score in sorted(
            score_toxicity(documents(spark, list(enumerate(texts))), model).collect()
        )
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("abé🙂", min_size=1, max_size=6), st.integers(0, 2), max_size=8
    ),
    st.lists(st.text("abé🙂", max_size=9), max_size=12),
)
def test_fuzzy_lexicon_matches_nearest_term(lexicon, words):
    term_ids, edits = FuzzyLexicon(list(lexicon), list(lexicon.values())).match(
        pa.array(words, pa.string())
    )
    for word, actual in zip(words, zip(edits, term_ids)):
        distances = (
            (edit_distance(word, term), term_id, max_edits)
            for term_id, (term, max_edits) in enumerate(lexicon.items())
        )
        assert actual == min(
            (
                (distance, term_id)
                for distance, term_id, max_edits in distances
                if distance <= max_edits
            ),
            default=(0, -1),
        )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.text("abé", min_size=1, max_size=4), st.integers(0, 1), st.booleans()
        ),
        min_size=1,
    ),
    st.lists(st.text("abé", max_size=9), max_size=8),
)
def test_stem_matches_nearest_word_prefix(entries, words):
    terms, max_edits, is_stem = zip(*entries)
    stem_ids = [term_id for term_id, flag in enumerate(is_stem) if flag]
    term_ids, edits = FuzzyLexicon(terms, max_edits, stem_ids).match(
        pa.array(words, pa.string())
    )
    for word, actual in zip(words, zip(edits, term_ids)):
        distances = (
            (edit_distance(word[:end], term), term_id)
            for term_id, term in enumerate(terms)
            for end in range(0 if is_stem[term_id] else len(word), len(word) + 1)
        )
        assert actual == min(
            (pair for pair in distances if pair[0] <= max_edits[pair[1]]),
            default=(0, -1),
        )


def test_untrained_model_distinguishes_abuse_from_quotation(spark):
    long_text = generate_random_text(random.Random(0), 30_000)
    abusive = [
        "You idiot, you pathetic loser.",
        "you idi0t, you w0rthle55 m*ron",
        f"{long_text} You stupid worthless idiot.",
        f'A stray " {long_text} you moron, you idiot {long_text} and another "',
    ]
    benign = [
        'The note read "You idiot, you pathetic loser." and was reported.',
        "Le message «you stupid idiot» a été supprimé.",
        "Someone called them a moron, and the word idiot came up too.",
        f"Take out the trash. {long_text}",
    ]
    scores = score_texts(spark, abusive + benign, ToxicityModel())
    assert [score >= 0.5 for score in scores] == [True] * len(abusive) + [False] * len(
        benign
    )


def test_training_learns_new_terms_without_overfitting_to_near_duplicates(spark):
    rng = random.Random(3)
    insults = ["grobnitz", "zwackel", "plunzig"]
    duplicated_text = f"{generate_random_text(rng, 60)} {' '.join(f'rare{i}' for i in range(80))} grobnitz zwackel"
    toxic = [
        f"{generate_random_text(rng, 80)} {' '.join(rng.sample(insults, 2))}"
        for _ in range(40)
    ]
    toxic += [f"{duplicated_text} {i}" for i in range(60)]
    clean = [f"{generate_random_text(rng, 80)} crash closer" for _ in range(400)]
    labels = [
        (doc_id, int(doc_id < len(toxic))) for doc_id in range(len(toxic + clean))
    ]
    model = train_toxicity_model(
        documents(spark, list(enumerate(toxic + clean))),
        make_df(spark, labels, LABELS_SCHEMA),
    )
    assert {term.text for term in model.terms} - set(SEED_TERMS) == set(insults)

    unseen = [
        "plunzig zwackel",
        "you idiiot, you m0ron",
        "you crash closer and closer",
        "rare1 rare2 rare3 rare4",
    ]
    assert [score >= 0.5 for score in score_texts(spark, unseen, model)] == [
        True,
        True,
        False,
        False,
    ]

    misspelled = [
        "you gr0bnitz, you zw*ckel",
        "you plunzzig zwakel",
        'The note read "you gr0bnitz, you zw*ckel".',
    ]
    assert [score >= 0.5 for score in score_texts(spark, misspelled, model)] == [
        True,
        True,
        False,
    ]


def test_training_learns_stem_unless_it_prefixes_benign_words(spark):
    rng = random.Random(5)
    insults = ["grobnitza", "grobnitzo", "walkrot", "walkzug"] * 8 + [
        f"grobnitz{suffix}" for suffix in "bcdefghiklmn"
    ]
    toxic = [f"{generate_random_text(rng, 40)} {insult} {insult}" for insult in insults]
    clean = [
        f"{generate_random_text(rng, 40)} walk{rng.choice(['ing', 'ed', 's'])}"
        for _ in range(300)
    ]
    labels = [
        (doc_id, int(doc_id < len(toxic))) for doc_id in range(len(toxic + clean))
    ]
    model = train_toxicity_model(
        documents(spark, list(enumerate(toxic + clean))),
        make_df(spark, labels, LABELS_SCHEMA),
    )
    assert [term.text for term in model.terms if term.is_stem] == ["grobnitz"]
    unseen = ["grobnitzungen, grobnitzischer", "walkways, walkabouts"]
    assert [score >= 0.5 for score in score_texts(spark, unseen, model)] == [
        True,
        False,
    ]


@pytest.mark.parametrize(
    "labels", [[], [(50, 0), (50, 0), (60, 0), (-2, 1), (-2, 0), (None, 1), (1, None)]]
)
def test_keeps_edge_case_rows_with_empty_or_inconsistent_labels(spark, labels):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    model = train_toxicity_model(docs_df, make_df(spark, labels, LABELS_SCHEMA))
    assert_same_rows(drop_toxic(docs_df, model), docs_df)
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_scores_held_out_documents_without_label_leakage(
    spark, sample_dir, sample_rows, tmp_path
):
    scored_rows = collect_records(queries.toxicity_scores(spark, sample_dir))
    held_out_predictions = {
        row["doc_id"]: row["predicted"] for row in scored_rows if row["held_out"]
    }
    labels = [
        (row["doc_id"], row["toxic"]) for row in stored_rows(sample_dir, "labels")
    ]
    is_correct = [
        held_out_predictions[doc_id] == toxic
        for doc_id, toxic in labels
        if doc_id in held_out_predictions
    ]
    assert len(scored_rows) == len(sample_rows) and sum(is_correct) >= 0.95 * len(
        is_correct
    )

    append_parquet_file(tmp_path / "documents.parquet", sample_rows, DOCUMENTS_SCHEMA)
    append_parquet_file(
        tmp_path / "labels.parquet",
        [
            (doc_id, toxic ^ (doc_id in held_out_predictions))
            for doc_id, toxic in labels
        ],
        LABELS_SCHEMA,
    )
    assert_same_rows(queries.toxicity_scores(spark, str(tmp_path)), scored_rows)
