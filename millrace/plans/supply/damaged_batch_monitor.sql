-- uses: described_batches, damage_places
SELECT * FROM described_batches SEMI JOIN damage_places USING (werks, lgort)
