"""Credit scorecards and IFRS 9 provisions for large loan books, on Apache Spark.

Terms used throughout: PD is probability of default, LGD loss given default, EAD exposure at default,
ECL expected credit loss, WoE weight of evidence and IV information value. A loan is "bad" if its
default flag is 1 and "good" otherwise.
"""

__version__ = "0.2.0"
