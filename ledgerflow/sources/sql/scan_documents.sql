-- Every document as stored.
SELECT * FROM txn_docs
