-- Composite keys and their positions among the training keys.
WITH keys AS (
    UNPIVOT (
        SELECT transaction_id, split,
               coalesce(card1::VARCHAR, 'nan') || '_' || if(isfinite(card2), card2::VARCHAR, 'nan') AS card1_card2,
               coalesce(card1::VARCHAR, 'nan') || '_' || if(isfinite(addr1), addr1::VARCHAR, 'nan') AS card1_addr1,
               coalesce(card4, 'nan') || '_' || coalesce(card6, 'nan') AS card_type_bank
        FROM card_transactions JOIN placement USING (transaction_id))
    ON card1_card2, card1_addr1, card_type_bank INTO NAME name VALUE text
),
codes AS (
    SELECT name, text, row_number() OVER (PARTITION BY name ORDER BY text) - 1 AS code
    FROM keys WHERE split = 'train' GROUP BY name, text
)
SELECT transaction_id,
       max(text) FILTER (name = 'card1_card2') AS card1_card2,
       max(text) FILTER (name = 'card1_addr1') AS card1_addr1,
       max(text) FILTER (name = 'card_type_bank') AS card_type_bank,
       coalesce(max(code) FILTER (name = 'card1_card2'), -1) AS card1_card2_code,
       coalesce(max(code) FILTER (name = 'card1_addr1'), -1) AS card1_addr1_code,
       coalesce(max(code) FILTER (name = 'card_type_bank'), -1) AS card_type_bank_code
FROM keys LEFT JOIN codes USING (name, text) GROUP BY ALL
