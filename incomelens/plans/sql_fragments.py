"""SQL fragments shared by the reference SQL of several jobs."""

# A row is clean when workclass, occupation and native_country are non-NULL
# and none equals "?" after trimming spaces (U+0020) only.
CLEAN_WHERE = """
  workclass IS NOT NULL AND trim(workclass, ' ') <> '?'
  AND occupation IS NOT NULL AND trim(occupation, ' ') <> '?'
  AND native_country IS NOT NULL AND trim(native_country, ' ') <> '?'
"""

# 1.0 for ">50K", 0.0 for "<=50K" once spaces and one final "." are removed.
LABEL_EXPR = """
  CASE regexp_replace(trim(salary, ' '), '\\.$', '')
    WHEN '>50K' THEN 1.0 WHEN '<=50K' THEN 0.0 END
"""
