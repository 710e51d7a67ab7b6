-- uses: bulk_update_prices
SELECT * FROM bulk_update_prices
