-- uses: profile_search
SELECT s.* FROM profile_search s JOIN cutoffs USING (query_name) WHERE full_score >= min_score
