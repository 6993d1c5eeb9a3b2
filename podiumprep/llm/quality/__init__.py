"""Quality rules: fixed thresholds, then robust outlier detection per language and source."""

from podiumprep.llm.quality.rules import QualityRules, assess_quality, drop_low_quality

__all__ = ["QualityRules", "assess_quality", "drop_low_quality"]
