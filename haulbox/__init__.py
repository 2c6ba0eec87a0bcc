"""haulbox: DataFrame jobs for a freight operations mailbox.

The package turns load reports and contact directories into per-carrier
status-request drafts, answers unread load enquiries with shipper and
consignee contacts, and applies mark-read and purge rules to mailbox
snapshots.  Every job is a Spark plan over tables; nothing sends mail.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
