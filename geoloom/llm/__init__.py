"""Prepare text corpora for language model training: filtering, deduplication, scoring, mixing and tokenization."""

from geoloom.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from geoloom.llm.language_model import BloomLanguageModel
from geoloom.llm.minhash import MinHash
from geoloom.llm.mixing import mix_sources, plan_mix
from geoloom.llm.near_dedup import drop_near_duplicates, near_duplicates
from geoloom.llm.packing import assemble_sequences, best_fit, cut_pieces
from geoloom.llm.quality import Rule, drop_low_quality, quality_report
from geoloom.llm.records import read_records, write_records
from geoloom.llm.relative_lz import remove_repeated_words
from geoloom.llm.suffix_index import SuffixIndex, remove_repeated_bytes
from geoloom.llm.token_counts import count_tokens
from geoloom.llm.tokenizer import Tokenizer

__all__ = [
    "BloomLanguageModel",
    "MinHash",
    "Rule",
    "SuffixIndex",
    "Tokenizer",
    "assemble_sequences",
    "best_fit",
    "count_tokens",
    "cut_pieces",
    "drop_exact_duplicates",
    "drop_low_quality",
    "drop_near_duplicates",
    "exact_duplicates",
    "mix_sources",
    "near_duplicates",
    "plan_mix",
    "quality_report",
    "read_records",
    "remove_repeated_bytes",
    "remove_repeated_words",
    "write_records",
]
