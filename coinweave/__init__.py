"""coinweave: a Spark-native ledger and transaction-graph engine for UTXO block chains.

Raw node blocks are parsed with a declared schema, unfolded into five month-partitioned
tables (blocks, transactions, inputs, outputs and a signed address ledger), deduplicated by
revision, queried for balances, unspent coins and activity, projected into an
address/transaction graph for hop and path analysis, and reconciled layer by layer.
Everything is a DataFrame plan: Catalyst and adaptive execution choose the physical strategy.
"""

__version__ = "0.1.0"
