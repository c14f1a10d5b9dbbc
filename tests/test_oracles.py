"""Each query with a DuckDB statement agrees with it on the sf0.01 tables."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from chatsieve.plans import cleaning, curation, inputs, keywords, lexical, reports, semantic
from chatsieve.plans.oracles import ORACLES

from row_checks import assert_same_rows, data_dir

QUERIES = {
    "label_max_tf": keywords.label_max_tf,
    "new_keyword_candidates": keywords.new_keyword_candidates,
    "joined_term_counts": lexical.joined_term_counts,
    "weight_bounds": lexical.weight_bounds,
    "lexicon_word_stats": reports.lexicon_word_stats,
    "inverted_index": lexical.inverted_index,
    "posting_list_sizes": lexical.posting_list_sizes,
    "top_label_counts": reports.top_label_counts,
    "user_match_summary": reports.user_match_summary,
    "assign_doc_roles": inputs.assign_doc_roles,
    "capped_seed_words": semantic.capped_seed_words,
    "semantic_postings": semantic.semantic_postings,
    "cross_match_seeds_lexical": curation.cross_match_seeds_lexical,
    "evaluate_lexical_match": curation.evaluate_lexical_match,
    "mine_matched_message_keywords": curation.mine_matched_message_keywords,
    "sample_matches_for_review": curation.sample_matches_for_review,
    "lexicon_neighbours_given_vectors": curation.lexicon_neighbours_given_vectors,
    "lexicon_weights": lexical.lexicon_weights,
    "mine_label_keywords": keywords.mine_label_keywords,
    "lexical_pair_scores": lexical.lexical_pair_scores,
    "match_seeds_lexical": lexical.match_seeds_lexical,
    "match_seeds_lexical_distinct": lexical.match_seeds_lexical_distinct,
    "clean_messages": cleaning.clean_messages,
    "parse_message_lines": cleaning.parse_message_lines,
    "rejected_message_lines": cleaning.rejected_message_lines,
    "message_copies": inputs.message_copies,
    "seed_copies": inputs.seed_copies,
    "corpus_size": inputs.corpus_size,
    "resolve_keyword_rules": inputs.resolve_keyword_rules,
    "label_term_counts": keywords.label_term_counts,
    "corpus_term_counts": keywords.corpus_term_counts,
    "lexicon_corpus_counts": lexical.lexicon_corpus_counts,
    "lexicon_messages": inputs.lexicon_messages,
    "rule_keyword_hits": lexical.rule_keyword_hits,
    "daily_rule_hits": reports.daily_rule_hits,
    "capped_seed_vocabulary": semantic.capped_seed_vocabulary,
}


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_duckdb(spark, name, scale):
    folder = data_dir(scale) if scale != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    df = QUERIES[name](spark, folder)
    expected = duck(folder).execute(ORACLES[name]).fetchall()
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected)
