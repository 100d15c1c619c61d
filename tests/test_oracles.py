"""Every job with a stated result matches its DuckDB reference SQL."""

from __future__ import annotations

import os

import pytest

from linewise.plans import files, gazetteer, rosters, runs, texts
from tests.compare import compare

CASES = {
    "key_counts": (gazetteer.approx_key_frequencies, gazetteer.KEY_COUNTS_SQL),
    "frequent_keys": (gazetteer.frequent_keys, gazetteer.FREQUENT_KEYS_SQL),
    "frequent_key_count": (gazetteer.count_frequent_keys, gazetteer.FREQUENT_KEY_COUNT_SQL),
    "key_counts_by_file": (gazetteer.key_frequencies_by_file, gazetteer.KEY_COUNTS_BY_FILE_SQL),
    "frequent_keys_by_file": (gazetteer.frequent_keys_by_file, gazetteer.FREQUENT_KEYS_BY_FILE_SQL),
    "key_counts_by_folder": (gazetteer.key_frequencies_by_folder, gazetteer.KEY_COUNTS_BY_FOLDER_SQL),
    "first_per_key": (gazetteer.first_per_key, gazetteer.FIRST_CITY_PER_KEY_SQL),
    "keys_per_file": (gazetteer.keys_per_file, gazetteer.KEYS_PER_FILE_SQL),
    "field_from_end": (gazetteer.field_from_end, gazetteer.FIELDS_FROM_END_SQL),
    "split_fields": (gazetteer.split_fields, gazetteer.SPLIT_FIELDS_SQL),
    "concat_reversed": (gazetteer.concat_reversed, gazetteer.KEYS_LAST_LINE_FIRST_SQL),
    "drop_header": (gazetteer.drop_header, gazetteer.DATA_LINES_SQL),
    "header_check": (gazetteer.header_check, gazetteer.HEADER_MISMATCHES_SQL),
    "city_register": (gazetteer.place_register, gazetteer.CITY_REGISTER_SQL),
    "course_ranks": (rosters.class_rank, rosters.COURSE_RANKS_SQL),
    "grade_inversions": (rosters.grade_inversions, rosters.GRADE_INVERSIONS_SQL),
    "misspelt_cities": (gazetteer.misspelt_cities, gazetteer.MISSPELT_CITIES_SQL),
    "word_pairs": (texts.collocations, texts.WORD_PAIRS_SQL),
    "copied_files": (files.duplicate_files, files.COPIED_FILES_SQL),
    "monthly_totals": (runs.tally_history, runs.MONTHLY_TOTALS_SQL),
    "word_lines": (texts.inverted_index, texts.WORD_LINES_SQL),
    "key_means": (rosters.key_means, rosters.GRADE_MEAN_ONLY_SQL),
    "mean_by": (rosters.mean_by, rosters.GRADE_MEANS_SQL),
    "key_means_by_file": (rosters.key_means_by_file, rosters.GRADE_MEANS_BY_FILE_SQL),
    "grade_distribution": (rosters.grade_distribution, rosters.GRADE_COUNTS_SQL),
    "key_and_measure": (rosters.key_and_measure, rosters.GRADE_AND_SCORE_SQL),
    "quarantine_rosters": (rosters.quarantine_rosters, rosters.UNUSABLE_ROSTER_LINES_SQL),
    "merge_counts": (runs.merge_counts, runs.MERGED_COUNTS_SQL),
    "merge_means": (runs.merge_means, runs.MERGED_MEANS_SQL),
    "tally_upsert": (runs.tally_upsert, runs.TALLY_TOTALS_SQL),
    "score_upsert": (runs.score_upsert, runs.SCORE_TOTALS_SQL),
    "tokenize": (texts.tokenize, texts.LINE_WORDS_SQL),
    "reverse_words": (texts.reverse_words, texts.REVERSED_WORDS_SQL),
    "byte_length": (texts.byte_length, texts.LINE_SIZES_SQL),
    "make_locator": (texts.make_locator, texts.LOCATORS_SQL),
    "secondary_sort": (texts.secondary_sort, texts.LINES_BY_FILE_LAST_FIRST_SQL),
    "alphabet_bucket": (texts.alphabet_bucket, texts.FILE_BUCKETS_SQL),
    "explode_tokens": (texts.explode_tokens, texts.WORD_TABLE_SQL),
    "explode_tokens_with_breaks": (texts.explode_tokens_with_breaks, texts.WORD_TABLE_WITH_BREAKS_SQL),
    "token_offsets": (texts.token_offsets, texts.TOKEN_SORT_KEYS_SQL),
    "word_frequencies": (texts.word_frequencies, texts.WORD_COUNTS_SQL),
    "top_words_per_file": (texts.top_words_per_file, texts.TOP_WORDS_PER_FILE_SQL),
    "word_file_counts": (texts.word_file_counts, texts.WORD_FILE_COUNTS_SQL),
    "file_stats": (texts.file_stats, texts.FILE_STATS_SQL),
    "reverse_document": (texts.reverse_document, texts.DOCUMENTS_REVERSED_SQL),
    "concat_reversed_all": (texts.concat_reversed_all, texts.CORPUS_REVERSED_SQL),
    "reverse_lines": (texts.reverse_lines, texts.REVERSED_LINES_SQL),
    "top_words": (texts.approx_top_words, texts.TOP_WORDS_SQL),
    "write_key_value": (files.write_key_value, files.WRITTEN_KEY_VALUE_LINES_SQL),
    "write_bucketed": (files.write_bucketed, files.WRITTEN_BUCKET_LINES_SQL),
    "parse_locator": (files.parse_locator, files.PARSED_LOCATORS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, name, scale):
    folder = os.path.join(data_dir, scale)
    job, sql = CASES[name]
    assert compare(job(spark, folder), sql, folder) is None
