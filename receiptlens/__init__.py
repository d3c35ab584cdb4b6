"""receiptlens: receipt-rewards analytics and data-quality auditing on Spark.

Raw nested feeds of users, brands and receipts become four relational model
tables; business questions, data-quality checks, streaming jobs and
approximate summaries run over them as DataFrame plans.
"""

__version__ = "0.1.0"
