-- Each transaction's split and era.
SELECT transaction_id, transaction_dt, split, era FROM card_transactions JOIN placement USING (transaction_id)
