"""End-to-end pipeline tests on a synthetic corpus with one case per stage."""

import random
from collections import Counter

import corpus_pipeline
from tests.llm.support import as_stored, documents, generate_text, make_document_rows
from tests.support import assert_same_rows, collect_tuples


def run_pipeline(spark, rows, data_dir):
    documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    sequences_df = corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))
    return [
        spark.read.parquet(str(data_dir / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ], sequences_df


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng, langs = random.Random(21), ["aa", "bb"]
    texts = [
        generate_text(rng, 20_000 if i == 9 else 200, langs[i % 2]) for i in range(60)
    ]
    passage = generate_text(rng, 51)
    texts += [
        texts[0],
        texts[1] + " öl",
        f"{generate_text(rng, 90)} 1 {passage} 3",
        None,
        f"{generate_text(rng, 90)} 2 {passage} 4",
    ]
    texts += ["", "1"]
    rows = make_document_rows(texts, lang=langs, source=["a", "b", None])
    rows[7] |= {"doc_id": None, "lang": None, "n_chars": None}
    (
        language_filtered_df,
        deduplicated_df,
        repeats_removed_df,
        mixed_df,
    ), sequences_df = run_pipeline(spark, [*rows, rows[2]], tmp_path)

    rows_with_letters = [row for row in rows if len(row["text"] or "") > 1]
    assert_same_rows(
        language_filtered_df, list(map(as_stored, [*rows_with_letters, rows[2]]))
    )
    deduplicated_rows = [
        row for row in rows_with_letters if row["doc_id"] not in (60, 61)
    ]
    assert_same_rows(deduplicated_df, list(map(as_stored, deduplicated_rows)))
    for row in deduplicated_rows[-2:]:
        row |= {
            "text": row["text"].replace(passage, ""),
            "n_chars": row["n_chars"] - len(passage),
        }
    assert_same_rows(repeats_removed_df, list(map(as_stored, deduplicated_rows)))

    copy_counts = Counter(collect_tuples(mixed_df))
    assert (
        copy_counts.keys() < set(collect_tuples(repeats_removed_df))
        and 1 < max(copy_counts.values()) <= 3
    )
    packed_copies = {
        (piece.doc_id, piece.copy_no)
        for row in sequences_df.collect()
        for piece in row.pieces
    }
    assert Counter(doc_id for doc_id, _ in packed_copies) == {
        row[0]: n for row, n in copy_counts.items()
    }
    assert sequences_df.filter("n_tokens < 2048").count() <= 1
    assert sequences_df.filter(
        "octet_length(ids) != 2 * if(bit_count(n_tokens) = 1, n_tokens, 2048)"
    ).isEmpty()


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    stage_dfs, sequences_df = run_pipeline(spark, [], tmp_path)
    assert (
        all(df.columns == documents(spark, []).columns for df in stage_dfs)
        and sequences_df.collect() == []
    )
